SELECT n.sno, l.school_id, adm_no, fb_no, term1, term2, term3, term4, total_fee_paid, discount_concession, exempted,
    total_fee_due, fine, class_no, (staff_name IS NOT NULL)::INTEGER AS staff, s.member_id AS staff_id,
    academic_year_id, total_fees, p.member_id AS payment_status_id
FROM ledger l
JOIN (SELECT sheet_id, row_no, row_number() OVER (ORDER BY sheet_id, row_no) AS sno FROM fee_lines) n
    USING (sheet_id, row_no)
JOIN load_ledger_dimensions p ON p.dimension = 'payment_status' AND p.label IS NOT DISTINCT FROM payment_status
LEFT JOIN load_ledger_dimensions s ON s.school_id = l.school_id AND s.label = staff_name
