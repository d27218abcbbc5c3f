SELECT school_id, academic_year_id, number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY school_id, academic_year_id ORDER BY number) - 1 AS last_missing,
    last_missing - number AS n_missing
FROM (
    SELECT DISTINCT school_id, academic_year_id, receipt_no::BIGINT AS number
    FROM receipt_lines
    WHERE regexp_full_match(receipt_no, '\d{1,18}')
)
QUALIFY n_missing > 0
