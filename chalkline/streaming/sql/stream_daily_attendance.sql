SELECT school_id, mark_date, count(*) FILTER (mark = 'P') AS n_present, count(*) FILTER (mark = 'A') AS n_absent,
    count(*) FILTER (mark = 'H') AS n_holiday, count(*) FILTER (mark = 'TC') AS n_transferred
FROM day_marks
GROUP BY ALL
