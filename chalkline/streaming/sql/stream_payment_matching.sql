SELECT DISTINCT school_id, adm_no, txn_id, receipt_no, amount, txn_date::DATE AS txn_day, paid_on
FROM gateway_entries
JOIN receipt_lines USING (school_id, adm_no)
WHERE succeeded AND amount = received_amount AND paid_on - txn_date::DATE BETWEEN 0 AND 7
