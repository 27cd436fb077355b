-- Uses: teacher_roster, swd_class_export, teacher_export
WITH left_out AS (
    SELECT contact_school_number AS school_number, school_year, teacher_code, count(*) AS swd_class_rows
    FROM swd_class_export
    ANTI JOIN teacher_export USING (contact_school_number, school_year, teacher_code)
    GROUP BY ALL
)
SELECT school_number, school_year, teacher_code, first_name, last_name, salutation, swd_class_rows
FROM left_out
JOIN teacher_roster USING (school_number, school_year, teacher_code)
QUALIFY row_number() OVER (PARTITION BY school_number, school_year, teacher_code ORDER BY roster_no) = 1
