SELECT school_id, academic_year_id, grain, date_trunc(grain, paid_on)::DATE AS period_start, count(*) AS n_receipts,
    count(DISTINCT adm_no) AS n_students, total(received_amount) AS total_amount
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM receipts)
GROUP BY ALL
