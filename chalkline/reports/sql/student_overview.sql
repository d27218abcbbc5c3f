WITH paid AS (
    SELECT school_id, academic_year_id, adm_no, count(*) AS n, total(received_amount) AS amount, max(paid_on) AS latest
    FROM receipts
    GROUP BY ALL
),
online AS (
    SELECT school_id, academic_year_id, adm_no, total(amount) AS amount
    FROM (
        SELECT *, (
            SELECT min(academic_year_id) FROM years WHERE txn_date::DATE BETWEEN start_date AND end_date
        ) AS academic_year_id
        FROM transactions
        WHERE succeeded
    )
    GROUP BY ALL
),
attended AS (
    SELECT school_id, academic_year_id, adm_no, count(*) FILTER (mark = 'P') AS p, count(*) FILTER (mark = 'A') AS a
    FROM day_marks
    GROUP BY ALL
)
SELECT school_id, academic_year_id, adm_no, e.student_name, e.class_no, payment_status, total_fee_due,
    coalesce(paid.n, 0) AS n_receipts, coalesce(paid.amount, 0) AS receipts_paid, paid.latest AS last_paid_on,
    coalesce(online.amount, 0) AS online_paid, coalesce(p, 0) AS n_present, coalesce(a, 0) AS n_absent
FROM enrolments e
LEFT JOIN ledger USING (school_id, academic_year_id, adm_no)
LEFT JOIN paid USING (school_id, academic_year_id, adm_no)
LEFT JOIN online USING (school_id, academic_year_id, adm_no)
LEFT JOIN attended USING (school_id, academic_year_id, adm_no)
