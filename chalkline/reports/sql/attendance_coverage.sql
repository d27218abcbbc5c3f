SELECT school_id, count(*) AS n_rows, count(DISTINCT mark_date) AS n_days, min(mark_date) AS first_day,
    max(mark_date) AS last_day, count(DISTINCT adm_no) AS n_students,
    count(DISTINCT adm_no) FILTER (is_valid_student(adm_no)) AS n_valid,
    count(DISTINCT l.adm_no) FILTER (is_valid_student(adm_no)) AS n_in_ledger
FROM marks
LEFT JOIN (SELECT DISTINCT school_id, adm_no FROM ledger) l USING (school_id, adm_no)
GROUP BY school_id
