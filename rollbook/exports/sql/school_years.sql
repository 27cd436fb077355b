-- Every school and year that has a record of any kind.
SELECT school_number, school_year FROM teachers
UNION SELECT school_number, school_year FROM class_names
UNION SELECT school_number, school_year FROM timetable_slots
UNION SELECT school_number, school_year FROM students
