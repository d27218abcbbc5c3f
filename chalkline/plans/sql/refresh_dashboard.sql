WITH student_days AS (
    SELECT *, count(*) FILTER (is_absent) OVER (PARTITION BY school_id, academic_year_id, adm_no) > 30 AS is_chronic
    FROM (
        SELECT school_id, academic_year_id, adm_no, mark_date AS day,
            status_id = 2 AS is_present, status_id = 1 AS is_absent
        FROM labelled_attendance
        UNION ALL
        SELECT school_id, academic_year_id, adm_no, mark_date, mark = 'P', mark = 'A'
        FROM day_marks
        ANTI JOIN labelled_attendance USING (school_id, academic_year_id, adm_no, mark_date)
        WHERE academic_year_id IS NOT NULL
    )
),
facts AS (
    FROM student_days
    UNION ALL BY NAME
    SELECT school_id, academic_year_id, adm_no, paid_on AS day, received_amount FROM load_sectioned_receipts
    UNION ALL BY NAME
    SELECT school_id, academic_year_id, adm_no, granted_on AS day, discount_given FROM load_concessions
),
entries AS (
    SELECT *, unnest([coalesce(strftime(day, '%Y-%m'), 'Unknown'), 'All']) AS month FROM facts
    UNION ALL BY NAME
    SELECT school_id, academic_year_id, adm_no, 'All' AS month, outcome, total_fee_due AS due
    FROM ledger
    JOIN reconcile_ledgers USING (school_id, academic_year_id, adm_no)
),
labelled AS (
    SELECT entries.*, coalesce(classes.class_label, 'Unknown') AS own_class, status_group(payment_status) AS own_status
    FROM entries
    LEFT JOIN ledger USING (school_id, academic_year_id, adm_no)
    LEFT JOIN classes USING (class_no)
)
SELECT school_id, academic_year_id, coalesce(own_class, 'All') AS class_label,
    coalesce(own_status, 'All') AS status_group, month, count(outcome) AS n_students,
    count(*) FILTER (outcome = 'mismatch') AS n_mismatched, total(due) AS pending, total(received_amount) AS collected,
    total(discount_given) AS concessions, count(*) FILTER (is_present) AS n_present,
    count(*) FILTER (is_absent) AS n_absent, count(DISTINCT adm_no) FILTER (is_absent) AS n_absentees,
    count(DISTINCT adm_no) FILTER (is_absent AND is_chronic) AS n_chronic
FROM labelled
GROUP BY school_id, academic_year_id, month, CUBE (own_class, own_status)
