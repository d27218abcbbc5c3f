SELECT school_id, academic_year_id, adm_no, student_name,
    count(*) FILTER (mark = 'A') AS n_absent, count(*) FILTER (mark = 'P') AS n_present,
    n_absent / (n_absent + n_present) AS absence_rate, max(mark_date) FILTER (mark = 'A') AS last_absent_on
FROM day_marks
LEFT JOIN enrolments USING (school_id, academic_year_id, adm_no)
WHERE academic_year_id IS NOT NULL
GROUP BY school_id, academic_year_id, adm_no, student_name
HAVING n_absent > 30
