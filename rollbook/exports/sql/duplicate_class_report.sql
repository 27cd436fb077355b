-- Uses: class_export
SELECT *
FROM class_export
QUALIFY count(*) OVER (PARTITION BY contact_school_number, school_year, school_class_code) > 1
