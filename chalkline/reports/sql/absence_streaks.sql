WITH runs AS (
    SELECT *, count(*) FILTER (mark = 'P') OVER history AS run, lead(mark_date) OVER history AS next_day
    FROM day_marks
    WHERE mark IN ('A', 'P')
    WINDOW history AS (PARTITION BY school_id, adm_no ORDER BY mark_date)
)
SELECT school_id, adm_no, min(mark_date) AS first_day, max(mark_date) AS last_day, count(*) AS n_absent,
    last(next_day ORDER BY mark_date) AS returned_on
FROM runs
WHERE mark = 'A'
GROUP BY school_id, adm_no, run
HAVING n_absent >= 3
