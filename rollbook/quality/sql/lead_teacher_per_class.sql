SELECT school_number, school_year, semester, class_name_id, count(*) OVER same_class AS teacher_count,
       teacher_id AS lead_teacher_id, count(*) AS lead_slots,
       count(*) / sum(count(*)) OVER same_class AS lead_share
FROM timetable_slots
SEMI JOIN teachers USING (school_number, school_year, semester, teacher_id)
WHERE class_name_id IS NOT NULL
GROUP BY school_number, school_year, semester, class_name_id, teacher_id
WINDOW same_class AS (PARTITION BY school_number, school_year, semester, class_name_id)
QUALIFY teacher_count > 1 AND row_number() OVER (same_class ORDER BY count(*) DESC, min(slot_pos)) = 1
