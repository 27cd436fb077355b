-- Uses: class_matches
SELECT school_number, school_year, semester, teacher_code, school_class_code, class_number,
       length(school_class_code)::INT AS code_length
FROM class_matches
WHERE NOT swd AND length(school_class_code) > 10
