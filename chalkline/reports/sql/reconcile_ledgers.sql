SELECT school_id, academic_year_id, adm_no,
    CASE
        WHEN id IS NULL THEN 'sheet_only'
        WHEN sheet_id IS NULL THEN 'portal_only'
        WHEN fees_diff = 0 AND paid_diff = 0 AND concession_diff = 0 AND due_diff = 0 THEN 'match'
        ELSE 'mismatch'
    END AS outcome,
    COLUMNS('_diff$')::DECIMAL(18, 2)
FROM (
    SELECT school_id, academic_year_id, adm_no, id, sheet_id,
        s.total_fees - p.total_fees AS fees_diff, s.total_fee_paid - p.total_fee_paid AS paid_diff,
        s.discount_concession - p.discount_concession AS concession_diff, total_fee_due - total_due AS due_diff
    FROM ledger s
    FULL JOIN (
        FROM load_fee_collection
        WHERE adm_no IS NOT NULL
        QUALIFY id = min(id) OVER (PARTITION BY school_id, academic_year_id, adm_no)
    ) p USING (school_id, academic_year_id, adm_no)
)
