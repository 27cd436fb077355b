-- Uses: document_records
SELECT record_pos AS class_pos, school_number, school_year, semester,
       record ->> 'ClassNameID' AS class_name_id, record ->> 'Code' AS class_code,
       record ->> 'SubjectCode' AS subject_code, record ->> 'BOSClassCode1' AS bos_class_code
FROM document_records
WHERE array_name = 'ClassNames'
