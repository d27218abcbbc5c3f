SELECT school_id, academic_year_id, mark_date, count(*) AS n_students,
    count(*) FILTER (status_id = 1) AS n_absent, count(*) FILTER (status_id = 2) AS n_present,
    count(*) FILTER (status_id = 3) AS n_not_joined, count(*) FILTER (status_id = 4) AS n_holiday,
    count(*) FILTER (status_id = 0) AS n_no_status, n_present / nullif(n_present + n_absent, 0) AS attendance_rate
FROM labelled_attendance
GROUP BY school_id, academic_year_id, mark_date
