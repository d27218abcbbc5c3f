SELECT sheet_id, row_no, school_id, academic_year_id, adm_no, dob_text,
    if(dob_text IS NULL, 'blank', 'unreadable') AS reason,
    max_by(dob, (academic_year_id, sheet_id, row_no)) OVER (PARTITION BY school_id, adm_no) AS suggested_dob
FROM roster_lines
QUALIFY dob IS NULL
