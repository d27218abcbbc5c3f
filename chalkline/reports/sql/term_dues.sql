WITH terms AS (
    SELECT school_id, academic_year_id, l.class_no, c.class_no IS NOT NULL AS is_known,
        discount_concession + exempted AS relief,
        list_transform([c.term1, c.term2, c.term3, c.term4], lambda fee: coalesce(fee, 0)) AS fees,
        unnest([1, 2, 3, 4]) AS term_no, unnest([l.term1, l.term2, l.term3, l.term4]) AS payment
    FROM ledger l
    LEFT JOIN classes c ON l.class_no = c.class_no
),
bills AS (
    SELECT *, if(is_known, greatest(least(fees[term_no], list_sum(fees[term_no:]) - relief), 0), NULL) AS bill
    FROM terms
)
SELECT school_id, academic_year_id, class_no, term_no, count(*) AS n_students,
    sum((payment < bill)::INTEGER)::BIGINT AS n_behind, sum(bill)::DECIMAL(18, 2) AS billed, total(payment) AS paid,
    (sum(greatest(bill - payment, 0)) FILTER (is_known))::DECIMAL(18, 2) AS outstanding
FROM bills
GROUP BY ALL
