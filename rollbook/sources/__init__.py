"""Readers with explicit schemas for Parquet tables, timetable documents and directories of saved files."""
