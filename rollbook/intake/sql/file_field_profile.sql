-- Uses: current_documents AS chosen_documents, document_records
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY school_year, array_name) AS all_objects,
           unnest(json_keys(record)) AS field_name
    FROM document_records
)
SELECT school_year, array_name, field_name, count(*) AS record_count,
       count(*) FILTER ((record ->> field_name) IS NULL) AS null_count,
       max(all_objects) - count(*) AS absent_count, count(DISTINCT file_id) AS file_count
FROM members
GROUP BY school_year, array_name, field_name
