SELECT school_id, academic_year_id, receipt_no, adm_no, row_number() OVER history AS payment_no, paid_on,
    received_amount, (sum(coalesce(received_amount, 0)) OVER history)::DECIMAL(18, 2) AS running_paid,
    (total_fee_paid + total_fee_due - running_paid)::DECIMAL(18, 2) AS balance
FROM receipts r
LEFT JOIN ledger USING (school_id, academic_year_id, adm_no)
WHERE adm_no IS NOT NULL
WINDOW history AS (PARTITION BY school_id, academic_year_id, adm_no ORDER BY paid_on, page_id, r.row_no)
