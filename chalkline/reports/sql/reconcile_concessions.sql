SELECT school_id, academic_year_id, adm_no, max(concession_type) AS concession_type,
    max(discount_concession) AS ledger_concession, count(id) AS n_granted, total(discount_given) AS granted,
    (ledger_concession - granted)::DECIMAL(18, 2) AS concession_diff,
    CASE
        WHEN ledger_concession IS NULL THEN 'no_ledger_row'
        WHEN concession_diff = 0 THEN 'match'
        WHEN n_granted = 0 THEN 'not_granted'
        ELSE 'mismatch'
    END AS outcome
FROM ledger
FULL JOIN load_concessions USING (school_id, academic_year_id, adm_no)
WHERE discount_concession <> 0 OR id IS NOT NULL
GROUP BY school_id, academic_year_id, adm_no
