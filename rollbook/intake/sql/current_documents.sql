-- The current document of every term.
-- Uses: checked_files
SELECT file_id, school_number, school_year, semester, document FROM checked_files WHERE status = 'current'
