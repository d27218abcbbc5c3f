SELECT * REPLACE (as_text(class_label) AS class_label, as_text(branch_name) AS branch_name) FROM class_sections
