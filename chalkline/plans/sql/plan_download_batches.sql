SELECT school_id, academic_year_id, (skipped // 31 + 1)::INTEGER AS batch_no,
    start_date + skipped::INTEGER AS batch_start, least(batch_start + 30, end_date) AS batch_end,
    'Attendance_' || academic_year || strftime(batch_start, '_%b') || strftime(batch_end, '_%b.csv') AS file_name
FROM (SELECT DISTINCT school_id, academic_year_id FROM roster_lines)
JOIN (SELECT *, unnest(range(0, end_date - start_date + 1, 31)) AS skipped FROM years) USING (academic_year_id)
