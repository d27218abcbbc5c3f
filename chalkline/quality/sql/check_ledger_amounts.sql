SELECT school_id, academic_year_id, adm_no, 'terms_sum' AS rule,
    (term1 + term2 + term3 + term4)::DECIMAL(18, 2) AS found_amount, total_fee_paid AS expected_amount
FROM ledger
WHERE found_amount <> expected_amount
UNION ALL
SELECT school_id, academic_year_id, adm_no, 'fee_structure', l.total_fees, c.total_fees
FROM ledger l
JOIN classes c USING (class_no)
WHERE l.total_fees <> c.total_fees
UNION ALL
SELECT school_id, academic_year_id, adm_no, 'negative_due', total_fee_due, 0 FROM ledger WHERE total_fee_due < 0
