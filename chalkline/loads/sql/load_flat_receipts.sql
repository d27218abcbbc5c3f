SELECT page_id, row_no, school_id, academic_year_id, sno, receipt_no, replace(class_label, '/', ' - ') AS class_label,
    adm_no, student_name, paid_on, received_amount, remarks
FROM receipt_cells
WINDOW page AS (PARTITION BY page_id ORDER BY row_no)
QUALIFY width IN (11, 12) AND width = first_value(width) OVER page
    AND academic_year_id IS NOT NULL AND paid_on IS NOT NULL
    AND NOT (academic_year = '2024-25' AND count(*) FILTER (contains(sno, 'TERM')) OVER page > 0)
