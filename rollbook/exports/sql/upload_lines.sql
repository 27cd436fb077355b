-- Every line of every kind of upload file, headers included.
-- Uses: school_years, enrolment_matches, class_matches, teacher_matches
WITH class_fields AS (
    SELECT *, [contact_school_number::TEXT, school_year::TEXT, stage, sace_code, credits, class_number::TEXT,
               program_variant, semester::TEXT, teacher_code, school_class_code, results_due] AS fields
    FROM class_matches
), records AS (
    SELECT contact_school_number AS school_number, school_year, 'TeacherImport.csv' AS file_name, place,
           [contact_school_number::TEXT, teacher_code, family_name, initials, title, teacher_type,
            teachers_registration_number, email_address, given_names, date_of_birth, gender] AS fields
    FROM teacher_matches
    UNION ALL
    SELECT school_number, school_year,
           if(swd, 'SWD_', '') || 'Stage' || stage || if(stage = '2', '', '_S' || semester)
               || '_CLASSIMP.csv',
           place, fields
    FROM class_fields
    UNION ALL
    SELECT school_number, school_year, 'Duplicate_Classes.csv', place, fields
    FROM class_fields
    WHERE NOT swd
    QUALIFY count(*) OVER (PARTITION BY school_number, school_year, school_class_code) > 1
    UNION ALL
    SELECT school_number, school_year,
           if(swd, 'SWD_', '') || 'Stage' || stage || '_S' || semester || '_ENRLIMP.csv', place,
           [contact_school_number::TEXT, registration_number, student_code, school_year::TEXT, semester::TEXT,
            stage::TEXT, sace_code, credits, enrolment_number, results_due, program_variant,
            teaching_school_number::TEXT, assessment_school_number::TEXT, class_number::TEXT,
            enrolment_status, repeat_indicator, school_class_code, stage_1_grade, partial_credits, ed_id]
    FROM enrolment_matches
), files AS (
    SELECT school_number, school_year, unnest([
        'TeacherImport.csv',
        'Stage1_S1_CLASSIMP.csv', 'Stage1_S2_CLASSIMP.csv', 'Stage2_CLASSIMP.csv',
        'Stage1_S1_ENRLIMP.csv', 'Stage1_S2_ENRLIMP.csv', 'Stage2_S1_ENRLIMP.csv',
        'SWD_Stage1_S1_CLASSIMP.csv', 'SWD_Stage1_S2_CLASSIMP.csv', 'SWD_Stage2_CLASSIMP.csv',
        'SWD_Stage1_S1_ENRLIMP.csv', 'SWD_Stage1_S2_ENRLIMP.csv', 'SWD_Stage2_S1_ENRLIMP.csv'
    ]) AS file_name
    FROM school_years
    UNION
    SELECT school_number, school_year, file_name FROM records WHERE file_name = 'Duplicate_Classes.csv'
)
SELECT school_number, school_year, file_name, 0::BIGINT AS line_no,
       CASE WHEN file_name = 'TeacherImport.csv' THEN
                'Contact School Number,Teacher Code,Family Name,Initials,Title,Type,'
                || 'Teachers Registration Number,Email Address,Given Names,Date of Birth,Gender'
            WHEN file_name LIKE '%ENRLIMP.csv' THEN
                'Contact School Number,Registration Number,Student Code,Year,Semester,Stage,SACE Code,'
                || 'Credits,Enrolment Number,Results Due,Program Variant,Teaching School Number,'
                || 'Assessment School Number,Class Number,Enrolment Status,Repeat Indicator,'
                || 'School Class Code,Stage 1 Grade,Partial Credits,ED ID'
            ELSE 'Contact School Number,Year,Stage,SACE Code,Credits,Class Number,Program Variant,Semester,'
                || 'Teacher Code,School Class Code,Results Due'
       END AS line
FROM files
UNION ALL
SELECT school_number, school_year, file_name,
       row_number() OVER (PARTITION BY school_number, school_year, file_name ORDER BY place),
       array_to_string([
           if(regexp_matches(field, '[",\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
           FOR field IN fields
       ], ',')
FROM records
SEMI JOIN files USING (school_number, school_year, file_name)
