SELECT school_id, academic_year_id, staff_name, count(*) AS n_children, list(adm_no ORDER BY adm_no) AS children,
    total(total_fees) AS total_fees, total(total_fee_paid) AS total_fee_paid,
    total(discount_concession) AS discount_concession, total(total_fee_due) AS total_fee_due
FROM ledger
WHERE staff_name IS NOT NULL
GROUP BY ALL
