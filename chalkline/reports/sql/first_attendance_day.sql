SELECT *,
    (
        SELECT count(DISTINCT mark_date) FROM day_marks m
        WHERE m.school_id = s.school_id AND m.academic_year_id = s.academic_year_id AND mark_date < first_day
    ) AS days_not_joined
FROM (
    SELECT school_id, academic_year_id, adm_no, min(mark_date) AS first_day, max(mark_date) AS last_day,
        max_by(mark, mark_date) AS last_mark
    FROM day_marks
    WHERE academic_year_id IS NOT NULL
    GROUP BY ALL
) s
