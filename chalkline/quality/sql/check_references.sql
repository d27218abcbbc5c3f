SELECT *, count(*) AS n_rows
FROM (
    SELECT 'ledger' AS child, school_id, academic_year_id, adm_no FROM ledger
    UNION ALL SELECT 'receipt', school_id, academic_year_id, adm_no FROM receipts WHERE adm_no IS NOT NULL
    UNION ALL SELECT 'attendance', school_id, academic_year_id, adm_no FROM day_marks
)
ANTI JOIN roster_lines USING (school_id, academic_year_id, adm_no)
GROUP BY ALL
