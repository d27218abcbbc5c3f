SELECT academic_year_id, school_id, count(*) AS n_students, total(l.total_fees) AS total_fees,
    total(total_fee_paid) AS collected, total(discount_concession) AS concessions, total(l.exempted) AS exempted,
    total(total_fee_due) AS pending, total(fine) AS fines,
    collected::DOUBLE / nullif(sum(l.total_fees), 0)::DOUBLE AS collected_share
FROM ledger l
GROUP BY academic_year_id, ROLLUP (school_id)
