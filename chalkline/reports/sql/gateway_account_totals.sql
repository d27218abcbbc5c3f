WITH legs AS (
    SELECT school_id, txn_id, product AS account_name, max(amount) AS part
    FROM gateway_entries
    WHERE succeeded AND product <> 'Multi'
    GROUP BY ALL
),
remainders AS (
    SELECT school_id, txn_id, NULL AS account_name, amount - total(legs.part) AS rest
    FROM transactions
    LEFT JOIN legs USING (school_id, txn_id)
    GROUP BY school_id, txn_id, amount
    HAVING rest > 0 OR count(legs.account_name) = 0
)
SELECT school_id, account_name, txn_date::DATE AS txn_day, count(*) AS n_payments, total(part) AS total_amount
FROM (FROM legs UNION ALL FROM remainders)
JOIN transactions USING (school_id, txn_id)
WHERE succeeded
GROUP BY ALL
