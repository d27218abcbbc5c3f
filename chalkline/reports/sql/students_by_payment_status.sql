SELECT *, n_students / sum(n_students) OVER (PARTITION BY school_id, academic_year_id) AS student_share
FROM (
    SELECT school_id, academic_year_id, status_group(payment_status) AS status_group, count(*) AS n_students
    FROM ledger
    GROUP BY ALL
)
