WITH RECURSIVE taught AS (
    SELECT DISTINCT school_number, school_year, semester, class_name_id, teacher_id
    FROM timetable_slots
    SEMI JOIN teachers USING (school_number, school_year, semester, teacher_id)
), links AS (
    SELECT DISTINCT school_number, school_year, a.teacher_id, b.teacher_id AS colleague
    FROM taught a JOIN taught b USING (school_number, school_year, semester, class_name_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.school_number, r.school_year, r.teacher_id, l.colleague
    FROM reach r
    JOIN links l
        ON l.school_number = r.school_number AND l.school_year = r.school_year AND l.teacher_id = r.colleague
)
SELECT school_number, school_year, teacher_id, min(colleague) AS team_id, count(*) AS team_size
FROM reach
GROUP BY ALL
HAVING count(*) > 1
