SELECT school_id, payment_id, count(page_id) AS n_legs, sum(term_amount)::DECIMAL(18, 2) AS legs_amount,
    max(received_amount) AS receipt_amount, max(amount) AS gateway_amount,
    CASE
        WHEN n_legs = 0 THEN 'gateway_only'
        WHEN count(txn_id) = 0 THEN 'portal_only'
        WHEN legs_amount = receipt_amount AND legs_amount = gateway_amount THEN 'match'
        ELSE 'mismatch'
    END AS outcome,
    count(*) FILTER (created <> date_added) > 0 AS posted_late
FROM (FROM load_portal_payments WHERE payment_id IS NOT NULL)
FULL JOIN (SELECT school_id, txn_id, txn_id AS payment_id, amount FROM transactions WHERE succeeded)
    USING (school_id, payment_id)
GROUP BY school_id, payment_id
