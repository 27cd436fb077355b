-- Uses: teacher_roster, class_matches
SELECT school_number, school_year, teacher_code, count(DISTINCT teacher_id) AS teacher_count,
       count(DISTINCT (first_name, last_name)) AS name_count, count(DISTINCT place) AS class_rows
FROM teacher_roster
LEFT JOIN (SELECT * FROM class_matches WHERE NOT swd) USING (school_number, school_year, teacher_code)
WHERE teacher_code IS NOT NULL
GROUP BY school_number, school_year, teacher_code
HAVING teacher_count > 1
