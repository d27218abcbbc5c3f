WITH registers AS (
    SELECT school_id, academic_year_id, class_no, mark_date AS sent_on, count(*) AS n_marks,
        bool_or(mark IN ('P', 'A')) AS was_open
    FROM day_marks
    WHERE academic_year_id IS NOT NULL AND class_no IS NOT NULL
    GROUP BY ALL
)
SELECT school_id, class_no, mark_date, max(sent_on) FILTER (sent_on < mark_date) AS previous_day,
    max_by(n_marks, sent_on) FILTER (sent_on < mark_date) AS n_expected
FROM (SELECT DISTINCT school_id, academic_year_id, sent_on AS mark_date FROM registers WHERE was_open)
JOIN registers USING (school_id, academic_year_id)
GROUP BY school_id, class_no, mark_date
HAVING mark_date BETWEEN min(sent_on) AND max(sent_on) AND NOT bool_or(sent_on = mark_date)
