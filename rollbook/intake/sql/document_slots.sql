-- Uses: document_records
SELECT record_pos AS slot_pos, school_number, school_year, semester,
       record ->> 'ClassNameID' AS class_name_id, record ->> 'TeacherID' AS teacher_id
FROM document_records
WHERE array_name = 'Timetable'
