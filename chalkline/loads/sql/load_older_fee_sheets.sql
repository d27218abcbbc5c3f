WITH body AS (
    SELECT *, list_transform(cells, lambda x: as_text(x)) AS c
    FROM file_records
    WHERE file_kind = 'fee_sheet'
    WINDOW file AS (PARTITION BY file_id)
    QUALIFY row_no BETWEEN 4 AND max(row_no) OVER file - 7 AND bool_or(row_no = 3 AND len(cells) = 19) OVER file
)
SELECT school_id, academic_year, c[3] AS adm_no, c[2] AS student_name, c[4] AS fb_no, as_integer(c[16]) AS class_no,
    as_money(c[6]) AS term1, as_money(c[7]) AS term2, as_money(c[8]) AS term3, as_money(c[9]) AS term4,
    as_money(c[10]) AS total_fee_paid, as_money(c[11]) AS discount_concession, as_money(c[12]) AS total_fee_due,
    as_money(c[14]) AS fine, (total_fee_paid + discount_concession + total_fee_due)::DECIMAL(18, 2) AS total_fees,
    c[15] AS payment_status, (c[19] IS NOT NULL)::INTEGER AS staff
FROM body
WHERE adm_no IS NOT NULL AND student_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY school_id, academic_year, adm_no ORDER BY class_no, student_name, file_id, row_no
) = 1
