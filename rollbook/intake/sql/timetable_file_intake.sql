-- Uses: checked_files
SELECT file_id, school_number, school_year, semester, status,
       if(problem IS NULL, json_array_length(document, '$.Teachers')::INT, NULL) AS teacher_count,
       if(problem IS NULL, json_array_length(document, '$.ClassNames')::INT, NULL) AS class_count,
       if(problem IS NULL, json_array_length(document, '$.Timetable')::INT, NULL) AS slot_count,
       if(problem IS NULL, json_array_length(document, '$.Students')::INT, NULL) AS student_count
FROM checked_files
