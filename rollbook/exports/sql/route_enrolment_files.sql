-- Uses: enrolment_matches
SELECT school_number, school_year, semester, stage,
       CASE WHEN stage || '_S' || semester IN ('1_S1', '1_S2', '2_S1')
            THEN 'Stage' || stage || '_S' || semester || '_ENRLIMP.csv' END AS file_name,
       count(*) AS row_count
FROM enrolment_matches
WHERE NOT swd
GROUP BY ALL
