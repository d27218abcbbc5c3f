SELECT school_id, academic_year_id, adm_no,
    row_number() OVER (PARTITION BY school_id, academic_year_id ORDER BY l.class_no, l.student_name, adm_no) AS list_no,
    l.student_name, l.class_no, total_fee_due, permission_upto, phone_no
FROM ledger l
LEFT JOIN enrolments USING (school_id, academic_year_id, adm_no)
WHERE lower(payment_status) = 'not paid'
