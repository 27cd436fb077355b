-- Uses: teacher_matches
SELECT * EXCLUDE (place) FROM teacher_matches
