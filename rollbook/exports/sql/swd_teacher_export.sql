-- Uses: teacher_roster, class_matches
SELECT DISTINCT school_number AS contact_school_number, school_year, teacher_code, last_name AS family_name,
       initials, salutation AS title, 'T' AS teacher_type, '' AS teachers_registration_number,
       '' AS email_address, first_name AS given_names, '' AS date_of_birth, '' AS gender
FROM teacher_roster
SEMI JOIN (SELECT * FROM class_matches WHERE swd) USING (school_number, school_year, teacher_code)
