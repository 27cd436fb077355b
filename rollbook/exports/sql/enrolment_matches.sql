-- The enrolment rows of both cohorts, with the place of each row's first match.
-- Uses: lesson_entries
WITH matches AS (
    SELECT school_number, school_year, semester, student_code, bos_code, class_code,
           contains(bos_class_code, 'SWD') AS swd,
           CASE WHEN regexp_matches(bos_class_code, '^[0-9]') THEN bos_class_code[1]::INT END AS stage,
           bos_class_code[2:4] AS sace_code, bos_class_code[5:6] AS credits,
           min([student_pos, lesson_no, class_pos]) AS place
    FROM lesson_entries
    JOIN class_names USING (school_number, school_year, semester, class_code)
    JOIN timetable_slots USING (school_number, school_year, semester, class_name_id)
    JOIN teachers USING (school_number, school_year, semester, teacher_id)
    WHERE bos_class_code IS NOT NULL
    GROUP BY school_number, school_year, semester, student_code, bos_code, class_code, class_name_id,
             bos_class_code, teacher_id, staff_code
), seen AS (
    SELECT *, min(place) OVER (
        PARTITION BY school_number, school_year, semester, swd, stage, sace_code, credits, class_code
    ) AS first_seen
    FROM matches
)
SELECT school_number AS contact_school_number, coalesce(bos_code, '') AS registration_number, student_code,
       school_year, semester, stage, sace_code, credits, '' AS enrolment_number,
       CASE WHEN contains(class_code, 'SWD') THEN 'D'
            ELSE CASE semester WHEN 1 THEN 'J' WHEN 2 THEN 'D' ELSE 'CHECK!' END END AS results_due,
       '' AS program_variant, school_number AS teaching_school_number,
       school_number AS assessment_school_number,
       CASE WHEN stage IS NULL THEN 0 ELSE dense_rank() OVER (
           PARTITION BY school_number, school_year, semester, swd, stage, sace_code, credits
           ORDER BY first_seen
       ) END::INT AS class_number,
       'E' AS enrolment_status, 'N' AS repeat_indicator, class_code AS school_class_code,
       '' AS stage_1_grade, '' AS partial_credits, student_code AS ed_id,
       school_number, swd, place
FROM seen
