-- The current documents of the schools and years that have both semesters.
-- Uses: current_documents
SELECT * FROM current_documents QUALIFY count(*) OVER (PARTITION BY school_number, school_year) = 2
