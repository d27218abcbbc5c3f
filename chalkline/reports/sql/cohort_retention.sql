WITH careers AS (
    SELECT school_id, adm_no, academic_year_id AS enrolled_in, grade_id,
        first_value(academic_year_id) OVER history AS cohort_year_id, lag(grade_id) OVER history AS earlier_grade
    FROM enrolments
    WINDOW history AS (PARTITION BY school_id, adm_no ORDER BY academic_year_id)
)
SELECT school_id, cohort_year_id, academic_year_id, count(DISTINCT adm_no) AS cohort_size,
    count(*) FILTER (enrolled_in = academic_year_id) AS n_enrolled, n_enrolled / cohort_size AS retention,
    count(*) FILTER (enrolled_in = academic_year_id AND grade_id > earlier_grade) AS n_promoted,
    count(*) FILTER (enrolled_in = academic_year_id AND grade_id = earlier_grade) AS n_repeating
FROM careers
JOIN (SELECT DISTINCT school_id, academic_year_id FROM enrolments) USING (school_id)
WHERE academic_year_id >= cohort_year_id
GROUP BY school_id, cohort_year_id, academic_year_id
