SELECT m.*, class_no,
    (SELECT min(academic_year_id) FROM years WHERE mark_date BETWEEN start_date AND end_date) AS academic_year_id
FROM (
    SELECT school_id, adm_no, mark_date, mark, plain_label(marks.class_label) AS class_label
    FROM marks
    WHERE is_valid_student(adm_no) AND mark_date IS NOT NULL AND mark IN ('A', 'P', 'H', 'TC')
    QUALIFY row_number() OVER (
        PARTITION BY school_id, adm_no, mark_date
        ORDER BY list_position(['A', 'P', 'H', 'TC'], mark), export_id DESC, marks.class_label
    ) = 1
) m
LEFT JOIN class_labels USING (class_label)
