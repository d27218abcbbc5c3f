WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY school_id, adm_no ORDER BY academic_year_id) - row_number() OVER (
            PARTITION BY school_id, adm_no, student_name, mother_name, father_name, phone_no ORDER BY academic_year_id
        ) AS island
    FROM enrolments
)
SELECT school_id, adm_no, (row_number() OVER history)::INTEGER AS version_no, min(academic_year_id) AS from_year_id,
    max(academic_year_id) AS to_year_id, lead(1) OVER history IS NULL AS is_current,
    student_name, mother_name, father_name, phone_no
FROM placed
GROUP BY school_id, adm_no, student_name, mother_name, father_name, phone_no, island
WINDOW history AS (PARTITION BY school_id, adm_no ORDER BY min(academic_year_id))
