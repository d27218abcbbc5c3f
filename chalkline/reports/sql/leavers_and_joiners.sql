WITH pairs AS (
    SELECT school_id, academic_year_id AS from_year_id,
        lead(academic_year_id) OVER (PARTITION BY school_id ORDER BY academic_year_id) AS to_year_id
    FROM (SELECT DISTINCT school_id, academic_year_id FROM roster_lines)
    QUALIFY to_year_id IS NOT NULL
)
SELECT school_id, from_year_id, to_year_id, adm_no,
    CASE WHEN count(*) = 2 THEN 'continuing' WHEN min(academic_year_id) = to_year_id THEN 'new' ELSE 'left' END AS movement
FROM pairs
JOIN enrolments USING (school_id)
WHERE academic_year_id IN (from_year_id, to_year_id)
GROUP BY school_id, from_year_id, to_year_id, adm_no
