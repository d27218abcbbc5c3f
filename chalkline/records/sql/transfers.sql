SELECT DISTINCT school_id, academic_year_id, as_text(adm_no) AS adm_no
FROM transfer_rows t
JOIN year_labels y ON y.academic_year = as_text(t.academic_year)
