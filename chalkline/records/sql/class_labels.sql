SELECT class_label, min(class_no) AS class_no FROM classes GROUP BY class_label
