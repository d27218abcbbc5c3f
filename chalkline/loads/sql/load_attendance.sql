SELECT student_no * 100000 + (mark_date - DATE '1900-01-01') AS id, * EXCLUDE (class_label, student_no)
FROM labelled_attendance
JOIN (
    SELECT school_id, academic_year_id, adm_no,
        row_number() OVER (ORDER BY school_id, academic_year_id, adm_no) AS student_no
    FROM ledger
) USING (school_id, academic_year_id, adm_no)
