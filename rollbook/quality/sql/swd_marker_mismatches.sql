SELECT class_pos, school_number, school_year, semester, class_code, bos_class_code,
       CASE WHEN bos_class_code NOT LIKE '%SWD%' AND regexp_matches(bos_class_code, '[Ss][Ww][Dd]')
                THEN 'wrong_case'
            WHEN bos_class_code NOT LIKE '%SWD%' AND class_code LIKE '%SWD%' THEN 'class_code_only'
            WHEN bos_class_code LIKE '%SWD%' AND coalesce(class_code, '') NOT LIKE '%SWD%'
                THEN 'packed_code_only' END AS problem
FROM class_names
WHERE problem IS NOT NULL
