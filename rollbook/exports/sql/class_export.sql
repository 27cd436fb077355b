-- Uses: class_matches
SELECT * EXCLUDE (school_number, swd, place) FROM class_matches WHERE NOT swd
