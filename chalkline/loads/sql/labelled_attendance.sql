WITH students AS (
    SELECT school_id, academic_year_id, adm_no, min_by(class_label, (file_id, row_no)) AS first_label
    FROM grid_records
    JOIN year_labels USING (academic_year)
    SEMI JOIN ledger USING (school_id, academic_year_id, adm_no)
    WHERE is_valid_student(adm_no)
    GROUP BY ALL
),
labelled AS (SELECT *, plain_label(first_label) AS class_label FROM students),
graded AS (SELECT *, label_grade(class_label) AS grade_id FROM labelled LEFT JOIN class_labels USING (class_label)),
listed AS (
    SELECT DISTINCT school_id, academic_year_id, unnest(days) AS mark_date
    FROM grid_headers
    JOIN year_labels USING (academic_year)
),
seen AS (
    SELECT school_id, academic_year_id, adm_no, mark_date, list(mark) AS given
    FROM grid_cells
    JOIN year_labels USING (academic_year)
    GROUP BY ALL
)
SELECT school_id, academic_year_id, adm_no, mark_date, class_label, class_no, grade_id,
    grade_branch(grade_id) AS branch_id,
    CASE
        WHEN 'A' IN given THEN 1
        WHEN 'P' IN given THEN 2
        WHEN 'H' IN given THEN 4
        WHEN mark_date < min(mark_date) FILTER (given IS NOT NULL) OVER student THEN 3
        ELSE 0
    END AS status_id
FROM graded
JOIN listed USING (school_id, academic_year_id)
LEFT JOIN seen USING (school_id, academic_year_id, adm_no, mark_date)
WHERE mark_date IS NOT NULL
WINDOW student AS (PARTITION BY school_id, academic_year_id, adm_no)
