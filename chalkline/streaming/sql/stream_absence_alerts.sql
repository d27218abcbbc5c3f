SELECT school_id, academic_year_id, adm_no, list(mark_date ORDER BY mark_date)[31] AS crossed_on, count(*) AS n_absent
FROM day_marks
WHERE mark = 'A' AND academic_year_id IS NOT NULL
GROUP BY ALL
HAVING n_absent > 30
