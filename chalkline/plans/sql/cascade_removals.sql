WITH children AS (
    SELECT 'ledger' AS child, school_id, adm_no, academic_year_id, NULL::DATE AS mark_date, class_no FROM ledger
    UNION ALL
    SELECT 'attendance', school_id, adm_no, academic_year_id, mark_date, class_no FROM day_marks
)
SELECT * REPLACE (
    if(class_no IN (SELECT class_no FROM classes WHERE class_label = 'Pre KG'), NULL, class_no) AS class_no
)
FROM children
ANTI JOIN transfers USING (school_id, academic_year_id, adm_no)
