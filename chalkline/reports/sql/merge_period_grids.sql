SELECT school_id, adm_no, mark_date, file_id, mark
FROM file_marks
QUALIFY row_number() OVER (PARTITION BY school_id, adm_no, mark_date ORDER BY strength, mark, file_id) = 1
