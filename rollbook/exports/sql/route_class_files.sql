-- Uses: class_matches
SELECT school_number, school_year, semester, stage,
       CASE WHEN stage = '2' THEN 'Stage2_CLASSIMP.csv'
            WHEN stage = '1' AND semester IN (1, 2) THEN 'Stage1_S' || semester || '_CLASSIMP.csv'
       END AS file_name,
       count(*) AS row_count
FROM class_matches
WHERE NOT swd
GROUP BY ALL
