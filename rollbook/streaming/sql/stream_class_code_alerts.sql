-- Uses: checked_files
WITH classes AS (
    SELECT school_number, school_year, semester, file_id, saved_at, status,
           unnest(document -> '$.ClassNames[*]') AS record
    FROM checked_files
    WHERE problem IS NULL
)
SELECT school_number, school_year, semester, record ->> 'Code' AS class_code,
       count(DISTINCT file_id) AS file_count, min(saved_at) AS first_saved_at, max(saved_at) AS last_saved_at,
       bool_or(status = 'current') AS still_open
FROM classes
WHERE length(record ->> 'Code') > 10 AND (record ->> 'BOSClassCode1') IS NOT NULL
GROUP BY ALL
