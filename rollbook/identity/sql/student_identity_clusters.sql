WITH RECURSIVE holdings AS (
    SELECT DISTINCT {'school': school_number, 'code': student_code} AS member,
           CASE WHEN regexp_full_match(bos_code, '[0-9]+[A-Z]') THEN bos_code END AS number
    FROM students
    WHERE student_code <> ''
), reach AS (
    SELECT member AS origin, member FROM holdings
    UNION
    SELECT origin, b.member FROM reach JOIN holdings a USING (member) JOIN holdings b ON b.number = a.number
)
SELECT origin.school AS school_number, origin.code AS student_code,
       min(member).school AS cluster_school_number, min(member).code AS cluster_student_code,
       count(DISTINCT member) AS member_count, count(DISTINCT member.school) AS school_count,
       count(DISTINCT number) AS number_count
FROM reach
JOIN holdings USING (member)
GROUP BY origin
