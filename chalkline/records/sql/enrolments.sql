SELECT * FROM roster_lines
QUALIFY row_number() OVER (PARTITION BY school_id, academic_year_id, adm_no ORDER BY sheet_id DESC, row_no DESC) = 1
