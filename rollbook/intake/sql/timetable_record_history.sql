-- Consecutive saves that hold a record equally often have the same difference between their two numbers below.
-- Uses: checked_files, separate_saves AS chosen_documents
-- Uses: document_teachers, document_classes, document_slots, document_students
WITH saves AS (
    SELECT school_number, school_year, semester, file_id, saved_at, row_number() OVER in_order AS save_no,
           lead(file_id) OVER in_order AS next_file_id, lead(saved_at) OVER in_order AS next_saved_at
    FROM checked_files
    WHERE problem IS NULL
    WINDOW in_order AS (PARTITION BY school_number, school_year, semester ORDER BY saved_at, file_id)
), held AS (
    SELECT school_number AS file_id, count(*) AS copies,
           struct_pack(
               record_type, teacher_id, staff_code, first_name, last_name, salutation, class_name_id, class_code,
               subject_code, bos_class_code, student_code, bos_code,
               lesson_codes := [lesson.class_code FOR lesson IN lessons]
           ) AS record
    FROM (
        SELECT 'teacher' AS record_type, * FROM document_teachers
        UNION ALL BY NAME SELECT 'class' AS record_type, * FROM document_classes
        UNION ALL BY NAME SELECT 'slot' AS record_type, * FROM document_slots
        UNION ALL BY NAME SELECT 'student' AS record_type, * FROM document_students
    )
    GROUP BY ALL
), runs AS (
    SELECT school_number, school_year, semester, record, copies, run,
           first(file_id ORDER BY save_no) AS from_file_id, last(next_file_id ORDER BY save_no) AS to_file_id,
           min(saved_at) AS valid_from, last(next_saved_at ORDER BY save_no) AS valid_to
    FROM (
        SELECT *, save_no - row_number() OVER (
            PARTITION BY school_number, school_year, semester, record, copies ORDER BY save_no
        ) AS run
        FROM held JOIN saves USING (file_id)
    )
    GROUP BY ALL
)
SELECT school_number, school_year, semester, record.*, copies, from_file_id, to_file_id, valid_from, valid_to
FROM runs
