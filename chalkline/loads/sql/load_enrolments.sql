WITH present AS (
    SELECT school_id, academic_year_id, adm_no, max(grade_id) AS top_grade FROM roster_lines GROUP BY ALL
),
school_years AS (
    SELECT school_id, academic_year_id, max(grade_id) AS top_grade,
        lag(academic_year_id) OVER w AS previous_id, lead(academic_year_id) OVER w AS next_id
    FROM roster_lines
    GROUP BY school_id, academic_year_id
    WINDOW w AS (PARTITION BY school_id ORDER BY academic_year_id)
)
SELECT row_number() OVER (
        ORDER BY l.school_id, l.academic_year_id, class_no, gender, student_name, sheet_id, row_no
    ) AS id,
    l.school_id, l.adm_no, class_no, grade_id, l.academic_year_id,
    CASE
        WHEN next_id IS NOT NULL AND later.adm_no IS NULL AND own.top_grade = s.top_grade THEN 4
        WHEN next_id IS NOT NULL AND t.adm_no IS NOT NULL THEN 5
        WHEN next_id IS NOT NULL AND later.adm_no IS NULL THEN 2
        WHEN previous_id IS NOT NULL AND earlier.adm_no IS NULL THEN 3
        ELSE 1
    END AS status_id,
    CASE WHEN grade_id BETWEEN 1 AND 3 THEN 1 WHEN grade_id BETWEEN 4 AND 8 THEN 2 ELSE 3 END AS branch_id
FROM roster_lines l
JOIN school_years s USING (school_id, academic_year_id)
JOIN present own USING (school_id, academic_year_id, adm_no)
LEFT JOIN transfers t USING (school_id, academic_year_id, adm_no)
LEFT JOIN present later
    ON later.school_id = l.school_id AND later.adm_no = l.adm_no AND later.academic_year_id = next_id
LEFT JOIN present earlier
    ON earlier.school_id = l.school_id AND earlier.adm_no = l.adm_no AND earlier.academic_year_id = previous_id
