"""Reports on timetable data: classes, teachers, students and subjects."""
