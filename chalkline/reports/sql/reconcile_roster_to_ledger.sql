SELECT *
FROM (
    SELECT school_id, academic_year_id, adm_no,
        unnest(CASE
            WHEN l.row_no IS NULL THEN ['not_billed']
            WHEN e.row_no IS NULL THEN ['not_enrolled']
            ELSE [
                if(e.class_no IS DISTINCT FROM l.class_no, 'other_class', NULL),
                if(upper(squeezed(e.student_name)) IS DISTINCT FROM upper(squeezed(l.student_name)), 'other_name', NULL)
            ]
        END) AS finding,
        e.student_name AS roster_name, e.class_no AS roster_class_no,
        l.student_name AS ledger_name, l.class_no AS ledger_class_no
    FROM enrolments e
    FULL JOIN ledger l USING (school_id, academic_year_id, adm_no)
)
WHERE finding IS NOT NULL
