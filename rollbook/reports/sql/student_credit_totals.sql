-- Uses: enrolment_matches
WITH stages AS (
    SELECT school_number, school_year, student_code, stage,
           20 * count(DISTINCT sace_code) FILTER (credits = '20')
           + 10 * count(DISTINCT (semester, sace_code)) FILTER (credits = '10') AS total
    FROM enrolment_matches
    WHERE student_code IS NOT NULL AND stage IN (1, 2) AND credits IN ('10', '20')
    GROUP BY ALL
)
SELECT school_number, school_year, student_code,
       sum(if(stage = 1, total, 0))::BIGINT AS stage1_credits,
       sum(if(stage = 2, total, 0))::BIGINT AS stage2_credits,
       (sum(sum(total)) OVER (PARTITION BY school_number, student_code ORDER BY school_year))::BIGINT
           AS credits_to_date
FROM stages
GROUP BY school_number, school_year, student_code
