WITH daily AS (
    SELECT school_id, mark_date, count(*) AS n_marked, count(*) FILTER (mark = 'A') AS n_absent
    FROM day_marks
    WHERE mark IN ('A', 'P')
    GROUP BY ALL
)
SELECT d.*, d.n_absent / d.n_marked AS absence_rate,
    if(count(b.mark_date) >= 5, sum(b.n_absent) / sum(b.n_marked), NULL) AS baseline_rate,
    count(b.mark_date) >= 5 AND d.n_absent >= 5
        AND d.n_absent * sum(b.n_marked) > 2 * d.n_marked * sum(b.n_absent) AS is_unusual
FROM daily d
LEFT JOIN daily b ON b.school_id = d.school_id AND b.mark_date BETWEEN d.mark_date - 28 AND d.mark_date - 1
GROUP BY d.school_id, d.mark_date, d.n_marked, d.n_absent
