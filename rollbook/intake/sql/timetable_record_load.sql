-- Uses: current_documents AS chosen_documents
-- Uses: document_teachers, document_classes, document_slots, document_students
SELECT school_number, school_year, semester, record_type,
       coalesce(teacher_pos, class_pos, slot_pos, student_pos)::INT AS record_pos,
       teacher_id, staff_code, first_name, last_name, salutation, class_name_id, class_code, subject_code,
       bos_class_code, student_code, bos_code, [lesson.class_code FOR lesson IN lessons] AS lesson_codes
FROM (
    SELECT 'teacher' AS record_type, * FROM document_teachers
    UNION ALL BY NAME SELECT 'class' AS record_type, * FROM document_classes
    UNION ALL BY NAME SELECT 'slot' AS record_type, * FROM document_slots
    UNION ALL BY NAME SELECT 'student' AS record_type, * FROM document_students
)
