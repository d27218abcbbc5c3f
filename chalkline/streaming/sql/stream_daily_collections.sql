SELECT school_id, paid_on, count(*) AS n_receipts, total(received_amount) AS total_amount FROM receipts GROUP BY ALL
