SELECT export_id, row_no, school_id, txn_id, product, description, amount, count(*) OVER id AS n_rows,
    row_number() OVER (id ORDER BY amount DESC NULLS LAST, export_id, row_no) = 1 AS kept
FROM gateway_entries
WINDOW id AS (PARTITION BY school_id, txn_id)
QUALIFY n_rows > 1
