-- Uses: document_records
SELECT record_pos AS student_pos, school_number, school_year, semester, record ->> 'Code' AS student_code,
       record ->> 'BOSCode' AS bos_code,
       [
           {'class_code': entry ->> 'ClassCode'}
           FOR entry IN from_json(record -> 'StudentLessons', '["JSON"]')
       ] AS lessons
FROM document_records
WHERE array_name = 'Students'
