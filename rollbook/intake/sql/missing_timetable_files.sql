-- Uses: checked_files
WITH expected AS (
    SELECT *, unnest([1, 2]) AS semester
    FROM (
        SELECT school_number,
               unnest((SELECT list(DISTINCT school_year) FROM checked_files WHERE status <> 'bad_name'))
                   AS school_year
        FROM schools
        WHERE channel = 'files'
    )
)
SELECT school_number, school_year, e.semester,
       if(bool_or(f.semester = e.semester), 'only_bad_content', 'not_sent') AS reason,
       count(*) FILTER (f.semester = e.semester) AS bad_content_files,
       count(*) FILTER (f.semester <> e.semester AND status = 'current') > 0 AS other_semester_present
FROM expected e
LEFT JOIN checked_files f USING (school_number, school_year)
GROUP BY school_number, school_year, e.semester
HAVING count(*) FILTER (f.semester = e.semester AND status = 'current') = 0
