SELECT school_id, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS n_transactions,
    total(amount) AS gross_amount, total(total_chargeable) AS charges, total(net_amount_to_be_paid) AS net_amount,
    count(*) FILTER (settlement_date IS NULL) AS n_unsettled,
    total(if(settlement_date IS NULL, amount, 0)) AS unsettled_amount,
    avg(settlement_date::DATE - txn_date::DATE) AS avg_lag_days,
    max(settlement_date::DATE - txn_date::DATE)::INTEGER AS max_lag_days
FROM transactions
WHERE succeeded
GROUP BY ALL
