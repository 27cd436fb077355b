-- Uses: enrolment_matches, class_matches
WITH sides AS (
    SELECT school_number, school_year, semester, stage, sace_code, credits, class_number, school_class_code,
           'no_class_row' AS problem, count(*) AS row_count
    FROM enrolment_matches WHERE NOT swd AND stage IN (1, 2) GROUP BY ALL
    UNION ALL
    SELECT school_number, school_year, semester, TRY_CAST(stage AS INT), sace_code, credits, class_number,
           school_class_code, 'no_enrolments', count(*)
    FROM class_matches WHERE NOT swd AND stage IN ('1', '2') GROUP BY ALL
)
SELECT *, school_class_code IS NOT NULL
          AND count(DISTINCT problem) OVER (PARTITION BY school_number, school_year, school_class_code) = 2
          AS code_on_other_side
FROM sides
QUALIFY count(*) OVER (
    PARTITION BY school_number, school_year, semester, stage, sace_code, credits, class_number,
                 school_class_code
) = 1
