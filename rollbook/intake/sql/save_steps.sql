-- Every good file beside the one saved just before it.
-- Uses: checked_files
SELECT school_number, school_year, semester, status, file_id AS new_file_id,
       lag(file_id) OVER (PARTITION BY school_number, school_year, semester ORDER BY saved_at, file_id)
           AS old_file_id
FROM checked_files
WHERE problem IS NULL
QUALIFY old_file_id IS NOT NULL
