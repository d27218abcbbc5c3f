SELECT school_id, class_no, mark_date, count(*) AS n_absent, list(adm_no ORDER BY adm_no) AS absentees
FROM day_marks
WHERE mark = 'A' AND mark_date = DATE '2026-12-01' - 1
GROUP BY ALL
