-- Uses: bundle_lines
SELECT *
FROM bundle_lines
WHERE file_name LIKE 'SWD%' AND school_number IN (SELECT school_number FROM schools WHERE swd_export)
