SELECT school_id, academic_year_id,
    (row_number() OVER (school_year ORDER BY total_fee_due DESC, class_no, adm_no))::INTEGER AS due_rank,
    adm_no, student_name, class_no, total_fee_due,
    total_fee_due::DOUBLE / (sum(total_fee_due) OVER school_year)::DOUBLE AS due_share
FROM ledger
WHERE total_fee_due > 0
WINDOW school_year AS (PARTITION BY school_id, academic_year_id)
QUALIFY due_rank <= 10
