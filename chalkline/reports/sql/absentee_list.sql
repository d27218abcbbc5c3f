SELECT school_id, adm_no, mark_date, academic_year_id, m.class_label, student_name, phone_no
FROM day_marks m
LEFT JOIN enrolments USING (school_id, academic_year_id, adm_no)
WHERE mark = 'A'
