WITH billed AS (SELECT DISTINCT school_id, adm_no, dense_rank() OVER (ORDER BY school_id, adm_no) AS n FROM fee_lines),
students AS (
    SELECT school_id, adm_no, min_by(class_label, (file_id, row_no)) AS first_label, min(n) AS student_no
    FROM grid_records
    JOIN billed USING (school_id, adm_no)
    WHERE adm_no <> '786' AND NOT regexp_full_match(adm_no, '[A-Za-z]+')
    GROUP BY school_id, adm_no
),
graded AS (SELECT *, label_grade(plain) AS grade_id FROM (SELECT *, plain_label(first_label) AS plain FROM students)),
listed AS (
    SELECT school_id, mark_date, min(academic_year_id) AS academic_year_id
    FROM (SELECT school_id, unnest(days) AS mark_date FROM grid_headers)
    JOIN years ON mark_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
seen AS (
    SELECT school_id, adm_no, mark_date, list(mark) AS given
    FROM grid_cells
    WHERE NOT (mark_date < '2024-04-01' AND regexp_full_match(adm_no, '\d+') AND TRY_CAST(adm_no AS DOUBLE) > 17165)
    GROUP BY ALL
),
firsts AS (SELECT school_id, adm_no, min(mark_date) AS first_marked FROM seen GROUP BY ALL),
last_lines AS (
    SELECT school_id, academic_year_id, adm_no, coalesce(c.class_no, 0) AS ledger_class
    FROM fee_lines l
    LEFT JOIN class_labels c USING (class_label)
    WINDOW student AS (PARTITION BY school_id, academic_year_id, adm_no)
    QUALIFY row_number() OVER (student ORDER BY l.class_no, student_name, sheet_id, row_no) = count(*) OVER student
)
SELECT student_no * 100000 + (mark_date - DATE '1900-01-01') AS id, school_id, adm_no, mark_date, academic_year_id,
    coalesce(ledger_class, 0) AS class_no, grade_id, grade_branch(grade_id) AS branch_id,
    CASE
        WHEN 'A' IN given THEN 1
        WHEN 'P' IN given THEN 2
        WHEN 'H' IN given THEN 4
        WHEN mark_date < first_marked THEN 3
        ELSE 0
    END AS status_id
FROM graded
JOIN listed USING (school_id)
LEFT JOIN firsts USING (school_id, adm_no)
LEFT JOIN seen USING (school_id, adm_no, mark_date)
LEFT JOIN last_lines USING (school_id, adm_no, academic_year_id)
WHERE ledger_class IS NOT NULL OR academic_year_id = (SELECT min(academic_year_id) FROM years)
