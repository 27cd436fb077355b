-- The class rows of both cohorts, with the place of each in its file.
-- Uses: teacher_roster, enrolment_matches
WITH matches AS (
    SELECT *, [semester, roster_no, slot_pos, class_pos] AS place
    FROM teacher_roster
    JOIN timetable_slots USING (school_number, school_year, teacher_id)
    JOIN class_names USING (school_number, school_year, semester, class_name_id)
    QUALIFY row_number() OVER (
        PARTITION BY school_number, school_year, semester, teacher_id, class_name_id ORDER BY place
    ) = 1
), first_of_year AS (
    SELECT *, contains(bos_class_code, 'SWD') AS swd, class_code AS school_class_code,
           bos_class_code[1:1] AS stage, bos_class_code[2:4] AS sace_code, bos_class_code[5:6] AS credits
    FROM matches
    WHERE subject_code IS NOT NULL AND bos_class_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY school_number, school_year, swd, teacher_code, class_code ORDER BY place
    ) = 1
), numbers AS (
    SELECT school_number, school_year, swd, school_class_code, class_number,
           min(list_prepend(semester, place)) AS first_enrolment
    FROM enrolment_matches
    WHERE NOT swd
    GROUP BY ALL
)
SELECT school_number AS contact_school_number, school_year, stage, sace_code, credits, class_number,
       '' AS program_variant, semester, teacher_code, school_class_code,
       CASE WHEN NOT swd AND semester = 1 AND credits <> '20'
                 AND (stage = '1' OR sace_code IN ('RPA', 'RPM', 'AIF', 'AIM'))
            THEN 'J' ELSE 'D' END AS results_due,
       school_number, swd, list_concat(place, first_enrolment) AS place
FROM first_of_year
LEFT JOIN numbers USING (school_number, school_year, swd, school_class_code)
