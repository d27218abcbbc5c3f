SELECT f.school_id, f.txn_id, f.adm_no, f.txn_date AS failed_at, s.txn_id AS recovery_txn_id,
    s.txn_date AS recovered_at, date_diff('second', f.txn_date, s.txn_date) AS seconds_to_recover
FROM (FROM transactions WHERE NOT succeeded AND adm_no IS NOT NULL AND txn_date IS NOT NULL) f
LEFT JOIN (FROM transactions WHERE succeeded) s
    ON s.school_id = f.school_id AND s.adm_no = f.adm_no
    AND s.txn_date BETWEEN f.txn_date AND f.txn_date + INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY f.school_id, f.txn_id ORDER BY s.txn_date, s.txn_id) = 1
