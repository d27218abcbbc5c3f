WITH weeks AS (
    SELECT school_id, academic_year_id, start_date, end_date,
        unnest(range((end_date - start_date) // 7 + 1))::INTEGER AS week_no
    FROM (SELECT DISTINCT school_id, academic_year_id FROM receipts)
    JOIN years USING (academic_year_id)
    WHERE start_date <= end_date
),
pace AS (
    SELECT school_id, academic_year_id, week_no,
        total(if(paid_week = week_no, received_amount, 0)) AS week_amount,
        total(if(paid_week <= week_no, received_amount, 0)) AS cumulative_amount
    FROM (
        SELECT *, (least(greatest(paid_on, start_date), end_date) - start_date) // 7 AS paid_week
        FROM weeks
        JOIN receipts USING (school_id, academic_year_id)
    )
    GROUP BY ALL
),
year_order AS (SELECT academic_year_id, lag(academic_year_id) OVER (ORDER BY academic_year_id) AS earlier_id FROM years)
SELECT p.*, earlier.cumulative_amount AS previous_cumulative
FROM pace p
JOIN year_order USING (academic_year_id)
LEFT JOIN pace earlier
    ON earlier.school_id = p.school_id AND earlier.week_no = p.week_no AND earlier.academic_year_id = earlier_id
