-- The upload lines when the record tables are those of the paired documents.
-- Uses: paired_documents AS chosen_documents, document_teachers AS teachers, document_classes AS class_names
-- Uses: document_slots AS timetable_slots, document_students AS students, upload_lines
SELECT * FROM upload_lines
