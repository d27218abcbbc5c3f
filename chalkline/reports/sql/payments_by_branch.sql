SELECT CASE grouping(branch_name, payment_status) WHEN 0 THEN 'status' WHEN 1 THEN 'branch' ELSE 'year' END AS grain,
    school_id, academic_year_id, branch_name, payment_status, count(*) AS n_students, total(total_fees) AS total_fees,
    total(total_fee_paid) AS total_fee_paid, total(total_fee_due) AS total_fee_due
FROM (
    SELECT l.* REPLACE (coalesce(payment_status, 'Unknown') AS payment_status),
        coalesce(branch_name, 'Unknown') AS branch_name
    FROM ledger l
    LEFT JOIN classes USING (class_no)
)
GROUP BY school_id, academic_year_id, ROLLUP (branch_name, payment_status)
