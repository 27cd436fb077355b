-- The faulty ones among upload_records. The key of a disability-unit class has no number, so it equals no other's.
WITH parsed AS (
    SELECT school_number, school_year, file_name, line_no, line, file_name LIKE 'SWD%' AS is_swd, [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM upload_records
    WHERE line_no > 0
), judged_teachers AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(f[2], '[A-Za-z]{1,8}') THEN 'bad_teacher_code'
        WHEN row_number() OVER (PARTITION BY school_number, school_year, f[2] ORDER BY line_no) > 1 THEN 'repeated'
    END AS problem
    FROM parsed
    WHERE file_name = 'TeacherImport.csv'
), staffed_classes AS (
    SELECT *, [f[8], f[3], f[4], f[5], f[10]] || if(is_swd, [], [f[6]]) AS class_key, CASE
        WHEN length(f[10]) NOT BETWEEN 1 AND 10 THEN 'bad_class_code'
        WHEN NOT EXISTS (
            FROM judged_teachers t
            WHERE t.school_number = c.school_number AND t.school_year = c.school_year
              AND t.f[2] = c.f[9] AND t.problem IS NULL
        ) THEN 'no_teacher'
    END AS own_problem
    FROM parsed c
    WHERE file_name LIKE '%CLASSIMP.csv'
), judged_classes AS (
    SELECT *, coalesce(own_problem, CASE WHEN row_number() OVER (
        PARTITION BY school_number, school_year, class_key, own_problem ORDER BY file_name, line_no
    ) > 1 THEN 'repeated' END) AS problem
    FROM staffed_classes
), judged_enrolments AS (
    SELECT *, CASE
        WHEN length(f[17]) NOT BETWEEN 1 AND 10 THEN 'bad_class_code'
        WHEN NOT EXISTS (
            FROM judged_classes c
            WHERE c.school_number = e.school_number AND c.school_year = e.school_year
              AND c.class_key = e.class_key AND c.problem IS NULL
        ) THEN 'no_class'
        WHEN row_number() OVER (
            PARTITION BY school_number, school_year, class_key, f[3], f[2] ORDER BY file_name, line_no
        ) > 1 THEN 'repeated'
    END AS problem
    FROM (SELECT *, [f[5], f[6], f[7], f[8], f[17]] || if(is_swd, [], [f[14]]) AS class_key FROM parsed) e
    WHERE file_name LIKE '%ENRLIMP.csv'
)
SELECT school_number, school_year, file_name, line_no, problem, line
FROM (FROM judged_teachers UNION ALL BY NAME FROM judged_classes UNION ALL BY NAME FROM judged_enrolments)
WHERE problem IS NOT NULL
