-- A row without a row_no is added to each table and never counted, so that an empty table keeps its columns.
WITH cells AS (
    SELECT 'roster_rows' AS table_name, row_no, column_name, stripped(cell) AS cell
    FROM (FROM roster_rows UNION ALL BY NAME SELECT NULL AS row_no)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sheet_id, row_no, school_id))))
    UNION ALL
    SELECT 'fee_sheet_rows', row_no, column_name, stripped(cell)
    FROM (FROM fee_sheet_rows UNION ALL BY NAME SELECT NULL AS row_no)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sheet_id, row_no, school_id))))
    UNION ALL
    SELECT 'gateway_rows', row_no, column_name, stripped(cell)
    FROM (FROM gateway_rows UNION ALL BY NAME SELECT NULL AS row_no)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_id, row_no, school_id, landed_at))))
)
SELECT table_name, column_name,
    count(row_no) FILTER (cell IS NULL) AS n_null,
    count(row_no) FILTER (cell = '') AS n_blank,
    count(row_no) FILTER (cell IN ('nan', 'NaN', 'NaT', 'None')) AS n_marker,
    count(row_no) - n_null - n_blank - n_marker AS n_present,
    count(DISTINCT cell) FILTER (cell NOT IN ('', 'nan', 'NaN', 'NaT', 'None')) AS n_distinct
FROM cells
GROUP BY table_name, column_name
