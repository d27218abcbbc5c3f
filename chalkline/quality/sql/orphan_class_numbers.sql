SELECT table_name, class_no, count(*) AS n_lines, count(DISTINCT school_id) AS n_schools
FROM (
    SELECT 'roster_rows' AS table_name, class_no, school_id FROM roster_lines
    UNION ALL SELECT 'fee_sheet_rows', class_no, school_id FROM fee_lines
)
WHERE class_no IS NOT NULL AND class_no NOT IN (SELECT class_no FROM classes)
GROUP BY ALL
