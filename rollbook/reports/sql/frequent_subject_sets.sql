-- Grows each frequent set by one later subject at a time, keeping the baskets that hold it.
-- Uses: certificate_enrolments
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY school_number, school_year, student_code) AS basket, sace_code
    FROM certificate_enrolments
    WHERE stage = 2
), holdings AS (
    SELECT DISTINCT basket, []::TEXT[] AS subjects, (SELECT max(basket) FROM items) AS all_baskets FROM items
    UNION ALL
    SELECT basket, list_append(subjects, sace_code), all_baskets
    FROM holdings JOIN items USING (basket)
    WHERE len(subjects) = 0 OR sace_code > subjects[-1]
    QUALIFY count(*) OVER (PARTITION BY subjects, sace_code) >= greatest(5, all_baskets / 200)
)
SELECT subjects, len(subjects)::INT AS set_size, count(*) AS basket_count,
       count(*) / max(all_baskets) AS support
FROM holdings
WHERE len(subjects) > 1
GROUP BY subjects
