SELECT r.school_id, r.academic_year_id, receipt_no, r.adm_no, received_amount, count(e.adm_no) AS n_candidates,
    if(count(e.adm_no) = 1, min(e.adm_no), NULL) AS suggested_adm_no
FROM (FROM receipts ANTI JOIN enrolments USING (school_id, academic_year_id, adm_no)) r
LEFT JOIN enrolments e
    ON e.school_id = r.school_id AND e.academic_year_id = r.academic_year_id
    AND upper(squeezed(e.student_name)) = upper(squeezed(r.student_name))
GROUP BY ALL
