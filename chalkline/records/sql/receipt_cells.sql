SELECT page_id, row_no, school_id, landed_at, academic_year, academic_year_id, len(c) AS width,
    c[1] AS sno, c[2] AS receipt_no, c[3] AS class_label, c[4] AS adm_no, c[5] AS student_name,
    as_date(c[6]) AS paid_on, as_number(c[-2]) AS received_amount, c[-1] AS remarks
FROM (
    SELECT * REPLACE (as_text(academic_year) AS academic_year), list_transform(cells, lambda x: as_text(x)) AS c
    FROM receipt_rows
)
LEFT JOIN year_labels USING (academic_year)
