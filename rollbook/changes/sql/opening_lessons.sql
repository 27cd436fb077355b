-- The distinct lessons of the start-of-term lists.
-- Uses: lesson_entries
SELECT DISTINCT school_number, school_year, semester, student_code, class_code, true AS opening
FROM lesson_entries
WHERE student_code IS NOT NULL AND class_code IS NOT NULL
