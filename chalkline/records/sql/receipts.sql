SELECT * FROM receipt_lines
QUALIFY row_number() OVER (PARTITION BY school_id, academic_year_id, receipt_no ORDER BY page_id DESC, row_no DESC) = 1
