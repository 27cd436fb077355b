-- Uses: enrolment_matches, class_matches
WITH classes AS (
    SELECT DISTINCT school_number, school_year, semester, school_class_code, TRY_CAST(stage AS INT) AS stage,
           sace_code, credits, results_due AS class_results_due
    FROM class_matches
    WHERE NOT swd AND stage IN ('1', '2')
)
SELECT classes.*, results_due AS enrolment_results_due, count(*) AS enrolment_rows,
       count(DISTINCT student_code) AS student_count
FROM classes
JOIN enrolment_matches
    USING (school_number, school_year, semester, school_class_code, stage, sace_code, credits)
WHERE NOT swd AND results_due <> class_results_due
GROUP BY ALL
