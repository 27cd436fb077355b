-- The distinct mainstream enrolments of every good file.
-- Uses: separate_saves AS chosen_documents, document_teachers AS teachers, document_classes AS class_names
-- Uses: document_slots AS timetable_slots, document_students AS students, enrolment_export
SELECT DISTINCT contact_school_number AS file_id, student_code, school_class_code, stage, sace_code, credits,
       class_number
FROM enrolment_export
