SELECT * REPLACE (as_text(adm_no) AS adm_no, as_text(class_label) AS class_label, as_text(mark) AS mark)
FROM attendance_marks
