-- Uses: document_records
SELECT record_pos AS teacher_pos, school_number, school_year, semester, record ->> 'TeacherID' AS teacher_id,
       record ->> 'Code' AS staff_code, record ->> 'FirstName' AS first_name,
       record ->> 'LastName' AS last_name, record ->> 'Salutation' AS salutation
FROM document_records
WHERE array_name = 'Teachers'
