SELECT school_id, grain,
    CASE grain WHEN 'day' THEN mark_date WHEN 'month' THEN date_trunc('month', mark_date)::DATE END AS period_start,
    if(grain = 'class', m.class_no, NULL) AS class_no, count(*) AS n_marked,
    count(*) FILTER (mark = 'P') AS n_present, count(*) FILTER (mark = 'A') AS n_absent,
    avg((mark = 'P')::INTEGER) FILTER (mark IN ('P', 'A')) AS attendance_rate
FROM (SELECT *, unnest(['day', 'month', 'class']) AS grain FROM day_marks) m
GROUP BY ALL
