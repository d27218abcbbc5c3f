SELECT school_id, academic_year_id, branch_id, count(DISTINCT class_no) AS n_classes, count(*) AS n_students,
    max(c.grade_id) AS top_grade_id
FROM enrolments
JOIN classes c USING (class_no)
GROUP BY ALL
HAVING n_classes > 1
