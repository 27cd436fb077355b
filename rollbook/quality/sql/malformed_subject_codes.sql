SELECT class_pos, school_number, school_year, semester, class_code, bos_class_code,
       bos_class_code[1:1] AS stage, bos_class_code[2:4] AS sace_code, bos_class_code[5:6] AS credits,
       bos_class_code[7:] AS suffix,
       CASE WHEN length(bos_class_code) < 6 THEN 'too_short'
            WHEN stage NOT IN ('1', '2') THEN 'bad_stage'
            WHEN NOT regexp_full_match(sace_code, '[A-Z]{3}') THEN 'bad_subject'
            WHEN NOT regexp_full_match(credits, '[0-9]{2}') THEN 'bad_credits'
            WHEN suffix NOT IN ('', 'SWD') THEN 'bad_suffix' END AS problem
FROM class_names
WHERE problem IS NOT NULL
