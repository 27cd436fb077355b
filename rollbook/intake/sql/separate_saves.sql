-- Every good document as a school of its own, numbered by its file id.
-- Uses: checked_files
SELECT file_id AS school_number, school_year, semester, document FROM checked_files WHERE problem IS NULL
