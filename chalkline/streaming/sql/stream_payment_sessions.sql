WITH attempts AS (
    SELECT *,
        txn_date > lag(txn_date) OVER (PARTITION BY school_id, adm_no ORDER BY txn_date) + INTERVAL 30 MINUTES AS opens
    FROM gateway_entries
    WHERE adm_no IS NOT NULL AND txn_date IS NOT NULL
)
SELECT school_id, adm_no, min(txn_date) AS started_at, max(txn_date) AS ended_at, count(DISTINCT txn_id) AS n_attempts,
    bool_or(succeeded) AS succeeded
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY school_id, adm_no ORDER BY txn_date) AS visit FROM attempts)
GROUP BY school_id, adm_no, visit
