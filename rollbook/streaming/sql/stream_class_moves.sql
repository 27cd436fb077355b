-- Uses: counted_changes
SELECT d.change_id AS drop_change_id, d.school_number, d.school_year, d.semester, d.student_code,
       d.class_code AS from_class_code, a.change_id AS add_change_id, a.class_code AS to_class_code
FROM counted_changes d
LEFT JOIN counted_changes a
    ON a.school_number = d.school_number AND a.school_year = d.school_year AND a.semester = d.semester
   AND a.student_code = d.student_code AND a.change_kind = 'add' AND a.class_code <> d.class_code
   AND a.changed_at BETWEEN d.changed_at AND d.changed_at + INTERVAL 10 MINUTES
WHERE d.change_kind = 'drop'
QUALIFY row_number() OVER (PARTITION BY d.change_id ORDER BY a.changed_at, a.change_id) = 1
