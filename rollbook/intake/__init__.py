"""Timetable document ingestion: select current saves, report missing files and track changes between saves."""
