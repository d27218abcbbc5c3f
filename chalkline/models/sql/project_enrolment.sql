WITH RECURSIVE graded AS (FROM enrolments WHERE grade_id BETWEEN 1 AND 13),
pairs AS (
    SELECT school_id, academic_year_id AS earlier,
        lead(academic_year_id) OVER (PARTITION BY school_id ORDER BY academic_year_id) AS later
    FROM (SELECT DISTINCT school_id, academic_year_id FROM graded)
    QUALIFY later IS NOT NULL
),
moves AS (
    SELECT school_id, a.grade_id AS source, b.grade_id AS target, count(*) AS n
    FROM (FROM pairs JOIN graded USING (school_id) WHERE academic_year_id = earlier) a
    FULL JOIN (FROM pairs JOIN graded USING (school_id) WHERE academic_year_id = later) b
        USING (school_id, earlier, adm_no)
    GROUP BY ALL
),
rates AS (SELECT *, n / sum(n) OVER (PARTITION BY school_id, source) AS rate FROM moves),
cells AS (
    SELECT s.*,
        (
            SELECT coalesce(sum(n), 0) FROM moves m
            WHERE m.school_id = s.school_id AND source IS NULL AND m.target = s.target
        ) / n_pairs AS intake,
        (
            SELECT count(*) FROM graded g
            WHERE g.school_id = s.school_id AND academic_year_id = last_year AND grade_id = s.target
        ) AS heads
    FROM (
        SELECT school_id, count(*) AS n_pairs, max(later) AS last_year, unnest(range(1, 14))::INTEGER AS target
        FROM pairs
        GROUP BY school_id
    ) s
),
path AS (
    SELECT school_id, 0 AS years_ahead, target AS grade_id, heads::DOUBLE AS expected_students FROM cells
    UNION ALL
    SELECT c.school_id, years_ahead + 1, c.target, intake + coalesce(sum(expected_students * rate), 0)
    FROM path
    JOIN cells c USING (school_id)
    LEFT JOIN rates r ON r.school_id = c.school_id AND r.source = grade_id AND r.target = c.target
    WHERE years_ahead < 5
    GROUP BY c.school_id, years_ahead, c.target, intake
)
SELECT * FROM path WHERE years_ahead > 0
