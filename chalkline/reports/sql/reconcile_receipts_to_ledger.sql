SELECT school_id, academic_year_id, adm_no, max(total_fee_paid) AS ledger_paid, count(receipt_no) AS n_receipts,
    total(received_amount) AS receipts_paid, (ledger_paid - receipts_paid)::DECIMAL(18, 2) AS paid_diff,
    CASE sign(paid_diff)
        WHEN 0 THEN 'match' WHEN -1 THEN 'ledger_behind' WHEN 1 THEN 'receipts_missing' ELSE 'no_ledger_row'
    END AS outcome
FROM ledger
FULL JOIN receipts USING (school_id, academic_year_id, adm_no)
WHERE adm_no IS NOT NULL
GROUP BY school_id, academic_year_id, adm_no
