SELECT school_number, school_year,
       row_number() OVER (PARTITION BY school_number, school_year ORDER BY min([semester, teacher_pos]))
           AS roster_no,
       teacher_id, staff_code, first_name, last_name, salutation,
       CASE WHEN last_name <> '' THEN first_name[1:7] || last_name[1] END AS teacher_code,
       nullif(first_name[1], '') AS initials
FROM teachers
GROUP BY school_number, school_year, teacher_id, staff_code, first_name, last_name, salutation
