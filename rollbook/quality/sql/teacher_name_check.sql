-- Uses: teacher_roster
SELECT school_number, school_year, roster_no, teacher_id, first_name, last_name, teacher_code,
       teacher_code IS NULL AS no_code,
       NOT regexp_full_match(coalesce(first_name, ''), '[A-Za-z]*') AS special_in_name,
       NOT regexp_full_match(coalesce(teacher_code, ''), '[A-Za-z]*') AS special_in_code
FROM teacher_roster
WHERE no_code OR special_in_name OR special_in_code
