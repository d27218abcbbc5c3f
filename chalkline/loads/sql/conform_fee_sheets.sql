WITH headers AS (
    SELECT file_id, list_transform(cells, lambda x: lower(regexp_replace(squeezed(x), '[./_-]', '', 'g'))) AS names,
        list_transform(
            [
                'admno', 'studentname', 'fbno', 'term1', 'term2', 'term3', 'term4', 'totalfeepaid',
                'discountconcession', 'exempted', 'totalfeedue', 'fine', 'classno', 'paymentstatus', 'concessiontype',
                'staffname'
            ],
            lambda wanted: list_position(names, wanted)
        ) AS places
    FROM file_records
    WHERE file_kind = 'fee_sheet' AND row_no = 3
),
bodies AS (
    SELECT 'fee_sheet_rows' AS source_table, sheet_id AS source_id, row_no, school_id,
        as_text(academic_year) AS academic_year, 0 AS n_missing,
        [
            adm_no, student_name, fb_no, term1, term2, term3, term4, total_fee_paid, discount_concession, exempted,
            total_fee_due, fine, class_no, payment_status, concession_type, staff_name
        ] AS given
    FROM fee_sheet_rows
    UNION ALL
    SELECT 'csv_files', file_id, row_no, school_id, academic_year, len(places) - list_count(places),
        list_transform(places, lambda place: cells[place])
    FROM file_records
    JOIN headers USING (file_id)
    WHERE row_no > 3
),
trimmed AS (
    SELECT *, list_transform(given, lambda x: as_text(x)) AS c
    FROM bodies
    QUALIFY row_number() OVER (PARTITION BY source_table, source_id ORDER BY row_no DESC) > 7
)
SELECT source_table, source_id, row_no, school_id, academic_year, c[1] AS adm_no, c[2] AS student_name, c[3] AS fb_no,
    as_money(c[4]) AS term1, as_money(c[5]) AS term2, as_money(c[6]) AS term3, as_money(c[7]) AS term4,
    as_money(c[8]) AS total_fee_paid, as_money(c[9]) AS discount_concession, as_money(c[10]) AS exempted,
    as_money(c[11]) AS total_fee_due, as_money(c[12]) AS fine, as_integer(c[13]) AS class_no,
    c[14] AS payment_status, c[15] AS concession_type, c[16] AS staff_name, n_missing::INTEGER AS n_missing,
    (list_count(c[4:13]) - list_count(list_transform(c[4:12], lambda x: as_number(x)))
        - (class_no IS NOT NULL)::INTEGER)::INTEGER AS n_unreadable
FROM trimmed
WHERE c[1] IS NOT NULL AND c[2] IS NOT NULL
