"""Models trained on timetable data. Each predictive model is trained on the years before the latest."""
