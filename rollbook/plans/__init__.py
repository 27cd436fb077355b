"""Export transformations that build the roster, enrolments, classes and teachers from a ``Timetable``."""
