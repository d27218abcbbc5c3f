SELECT school_id, academic_year_id, account_name, upper(r.payment_mode) AS payment_mode, paid_on,
    count(*) AS n_receipts, total(received_amount) AS total_amount
FROM load_sectioned_receipts r
WHERE upper(r.payment_mode) <> 'CASH'
GROUP BY ALL
