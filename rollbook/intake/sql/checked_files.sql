-- Every distinct file with its term, its status and, if it is JSON at all, its document.
WITH named AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(file_name, 'TTD_[0-9]{4}_S[12]\.tfx') THEN file_name[5:8]::INT END
               AS school_year,
           CASE WHEN school_year IS NOT NULL THEN file_name[11]::INT END AS semester,
           CASE WHEN json_valid(json_text) THEN json_text END AS document
    FROM timetable_files
), judged AS (
    SELECT *, CASE
        WHEN school_year IS NULL THEN 'bad_name'
        WHEN len([
            member FOR member IN ['$.Teachers', '$.ClassNames', '$.Timetable', '$.Students']
            IF json_type(document, member) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(json_extract(document, member), '$[*]'))
        ]) < 4 THEN 'bad_content'
    END AS problem
    FROM named
)
SELECT *, coalesce(problem, CASE row_number() OVER (
    PARTITION BY school_number, school_year, semester, problem ORDER BY saved_at DESC, file_id DESC
) WHEN 1 THEN 'current' ELSE 'superseded' END) AS status
FROM judged
