-- Uses: lesson_states
SELECT school_number, school_year, semester, class_code,
       count(*) FILTER (in_opening_list) AS opening_count, count(*) FILTER (held) AS current_count,
       count(*) FILTER (held AND NOT in_opening_list) AS joined_count,
       count(*) FILTER (in_opening_list AND NOT held) AS left_count
FROM lesson_states
GROUP BY ALL
