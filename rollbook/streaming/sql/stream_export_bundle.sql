-- Uses: export_bundle
WITH sources AS (
    SELECT school_number, school_year, arg_min(file_id, semester) AS s1_file_id,
           arg_max(file_id, semester) AS s2_file_id
    FROM chosen_documents
    GROUP BY ALL
)
SELECT school_number, school_year, file_name, max(line_no) AS row_count, s1_file_id, s2_file_id
FROM export_bundle
JOIN sources USING (school_number, school_year)
GROUP BY ALL
