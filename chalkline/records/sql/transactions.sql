SELECT * FROM gateway_entries
QUALIFY row_number() OVER (PARTITION BY school_id, txn_id ORDER BY amount DESC NULLS LAST, export_id, row_no) = 1
