-- The distinct adds and drops that name a student and a class.
SELECT DISTINCT *
FROM lesson_changes
WHERE change_kind IN ('add', 'drop') AND student_code IS NOT NULL AND class_code IS NOT NULL
