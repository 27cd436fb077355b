-- Uses: bundle_lines
SELECT * FROM bundle_lines WHERE file_name NOT LIKE 'SWD%'
