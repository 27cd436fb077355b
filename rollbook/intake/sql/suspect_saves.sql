-- Uses: separate_saves AS chosen_documents, document_teachers AS teachers, document_classes AS class_names
-- Uses: document_slots AS timetable_slots, document_students AS students, enrolment_export
WITH measured AS (
    SELECT file_id, school_number, school_year, semester, saved_at, status,
           (SELECT count(bos_class_code) FROM class_names c WHERE c.school_number = file_id) AS classes,
           (SELECT count(*) FROM enrolment_export WHERE contact_school_number = file_id) AS enrolments,
           json_array_length(document, '$.Timetable')::BIGINT AS slots,
           json_array_length(document, '$.Students')::BIGINT AS students,
           json_array_length(document, '$.Teachers')::BIGINT AS teachers
    FROM checked_files
    WHERE problem IS NULL
), failures AS (
    SELECT file_id, measure
    FROM measured UNPIVOT (amount FOR measure IN (classes, enrolments, slots, students, teachers))
    QUALIFY amount = 0 OR 2 * amount < max(amount) OVER (
        PARTITION BY school_number, school_year, semester, measure ORDER BY saved_at, file_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), fallbacks AS (
    SELECT school_number, school_year, semester, file_id AS fallback_file_id, enrolments AS fallback_enrolment_rows
    FROM measured ANTI JOIN failures USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY school_number, school_year, semester ORDER BY saved_at DESC, file_id DESC
    ) = 1
)
SELECT file_id, school_number, school_year, semester, failed_measures, enrolments AS enrolment_rows,
       fallback_file_id, fallback_enrolment_rows
FROM measured
JOIN (SELECT file_id, list(measure ORDER BY measure) AS failed_measures FROM failures GROUP BY ALL) USING (file_id)
LEFT JOIN fallbacks USING (school_number, school_year, semester)
WHERE status = 'current'
