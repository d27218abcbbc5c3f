SELECT 'payment_status' AS dimension, NULL::BIGINT AS school_id,
    row_number() OVER (ORDER BY payment_status NULLS FIRST) AS member_id, payment_status AS label
FROM (SELECT DISTINCT payment_status FROM fee_lines)
UNION ALL
SELECT 'staff', school_id, row_number() OVER (PARTITION BY school_id ORDER BY min(place)), staff_name
FROM (
    SELECT *, row_number() OVER (ORDER BY academic_year_id, class_no, student_name, sheet_id, row_no) AS place
    FROM fee_lines
)
WHERE staff_name IS NOT NULL
GROUP BY school_id, staff_name
