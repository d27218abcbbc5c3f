SELECT c.school_id, c.academic_year_id, calendar_date, year(calendar_date)::INTEGER AS calendar_year,
    strftime(calendar_date, '%b') AS month_name, dayname(calendar_date) AS weekday_name,
    coalesce(list_contains(holidays, calendar_date), false)::INTEGER AS is_holiday,
    count(receipt_no) AS n_receipts, total(received_amount) AS total_amount
FROM (
    SELECT *, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS calendar_date
    FROM (SELECT DISTINCT school_id, academic_year_id FROM receipts)
    JOIN years USING (academic_year_id)
) c
LEFT JOIN receipts r ON r.school_id = c.school_id AND r.academic_year_id = c.academic_year_id AND paid_on = calendar_date
GROUP BY ALL
