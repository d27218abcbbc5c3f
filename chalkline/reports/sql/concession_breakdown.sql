SELECT school_id, academic_year_id,
    CASE 0 WHEN grouping(adm_no) THEN 'student' WHEN grouping(class_no) THEN 'class' ELSE 'month' END AS grain,
    adm_no, class_no, month_start, count(*) AS n_concessions, count(DISTINCT adm_no) AS n_students,
    total(discount_given) AS total_discount
FROM (
    SELECT *, date_trunc('month', granted_on)::DATE AS month_start
    FROM load_concessions
    LEFT JOIN enrolments USING (school_id, academic_year_id, adm_no)
)
GROUP BY school_id, academic_year_id, GROUPING SETS (adm_no, class_no, month_start)
