SELECT school_id, 'class' AS dimension, class_no AS member_id,
    first(class_label ORDER BY academic_year_id, adm_no) AS label,
    first(grade_id ORDER BY academic_year_id, adm_no) AS parent_id, NULL::VARCHAR AS color
FROM labelled_attendance
GROUP BY school_id, class_no
UNION
SELECT school_id, 'grade', grade_id,
    ['Pre KG', 'LKG', 'UKG', 'I', 'II', 'III', 'IV', 'V', 'VI', 'VII', 'VIII', 'IX', 'X'][grade_id], branch_id,
    [
        '#FFC0CB', '#FFD700', '#FFA07A', '#ADD8E6', '#90EE90', '#FFA500', '#87CEEB', '#32CD32', '#6A5ACD', '#008080',
        '#4682B4', '#8B0000', '#4B0082'
    ][grade_id]
FROM labelled_attendance
UNION
SELECT school_id, 'branch', branch_id, ['Kindergarten', 'Primary', 'Higher'][branch_id], NULL, NULL
FROM labelled_attendance
UNION
SELECT school_id, 'status', status_id, ['Absent', 'Present', 'Not Joined', 'Holiday'][status_id], NULL, NULL
FROM labelled_attendance
