SELECT *, count(*) AS n_rows
FROM (
    SELECT 'roster' AS rule, school_id, academic_year_id, NULL::DATE AS mark_date, adm_no AS key_value FROM roster_lines
    UNION ALL SELECT 'ledger', school_id, academic_year_id, NULL, adm_no FROM fee_lines
    UNION ALL SELECT 'receipt', school_id, academic_year_id, NULL, receipt_no FROM receipt_lines
    UNION ALL
    SELECT 'attendance', school_id, NULL, mark_date, adm_no
    FROM marks
    WHERE adm_no IS NOT NULL AND mark_date IS NOT NULL
)
GROUP BY ALL
HAVING n_rows > 1
