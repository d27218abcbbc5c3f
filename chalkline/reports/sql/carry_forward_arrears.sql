SELECT school_id, adm_no, academic_year_id, (carried - total_fee_due)::DECIMAL(18, 2) AS brought_forward,
    total_fee_due AS year_due, carried::DECIMAL(18, 2) AS carried_forward,
    carried > 0
        AND EXISTS (FROM roster_lines r WHERE r.school_id = l.school_id AND r.academic_year_id > l.academic_year_id)
        AND NOT EXISTS (
            FROM roster_lines r
            WHERE r.school_id = l.school_id AND r.adm_no = l.adm_no AND r.academic_year_id > l.academic_year_id
        ) AS left_in_arrears
FROM (
    SELECT *, sum(total_fee_due) OVER (PARTITION BY school_id, adm_no ORDER BY academic_year_id) AS carried FROM ledger
) l
