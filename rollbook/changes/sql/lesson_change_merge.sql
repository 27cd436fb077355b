-- Uses: lesson_states
SELECT * EXCLUDE (held) FROM lesson_states WHERE held
