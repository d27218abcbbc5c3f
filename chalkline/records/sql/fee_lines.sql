SELECT *, (total_fee_paid + discount_concession + exempted + total_fee_due)::DECIMAL(18, 2) AS total_fees
FROM (
    SELECT * REPLACE (
        as_integer(class_no) AS class_no,
        as_money(term1) AS term1, as_money(term2) AS term2, as_money(term3) AS term3, as_money(term4) AS term4,
        as_money(total_fee_paid) AS total_fee_paid, as_money(discount_concession) AS discount_concession,
        as_money(exempted) AS exempted, as_money(total_fee_due) AS total_fee_due, as_money(fine) AS fine
    )
    FROM fee_line_texts
)
