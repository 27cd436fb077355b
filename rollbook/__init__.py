"""Rollbook turns school timetables into certificate upload files, checks and reports on Apache Spark."""
