-- The teacher rows, with the place of each in its file.
-- Uses: teacher_roster, class_matches
SELECT school_number AS contact_school_number, school_year, teacher_code, last_name AS family_name, initials,
       salutation AS title, 'T' AS teacher_type, '' AS teachers_registration_number, '' AS email_address,
       first_name AS given_names, '' AS date_of_birth, '' AS gender, [min(roster_no)] AS place
FROM teacher_roster
SEMI JOIN (SELECT * FROM class_matches WHERE NOT swd) USING (school_number, school_year, teacher_code)
GROUP BY school_number, school_year, teacher_code, last_name, initials, salutation, first_name
