-- Every element of the four arrays, in whichever documents the statement that uses this one has chosen.
WITH arrays AS (
    SELECT * EXCLUDE (document), (document -> array_name) -> '$[*]' AS records
    FROM (
        SELECT *, unnest(['Teachers', 'ClassNames', 'Timetable', 'Students']) AS array_name
        FROM chosen_documents
    )
)
SELECT * EXCLUDE (records), generate_subscripts(records, 1) AS record_pos, unnest(records) AS record
FROM arrays
