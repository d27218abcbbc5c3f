WITH checked AS (
    SELECT 'roster_rows' AS table_name, sheet_id, row_no, school_id, unnest([
        ('student_name', 'required', student_name IS NULL),
        ('class_label', 'required', class_label IS NULL),
        ('gender', 'required', gender IS NULL),
        ('phone_no', 'required', phone_no IS NULL),
        ('dob', 'required', dob IS NULL),
        ('class_no', 'required', class_no IS NULL),
        ('gender', 'domain', gender NOT IN ('MALE', 'FEMALE')),
        ('adm_no', 'length', length(adm_no) > 20),
        ('phone_no', 'length', length(phone_no) > 25),
        ('student_name', 'length', length(student_name) > 100),
        ('mother_name', 'length', length(mother_name) > 100),
        ('father_name', 'length', length(father_name) > 100)
    ]) AS finding
    FROM roster_lines
    UNION ALL
    SELECT 'fee_sheet_rows', sheet_id, row_no, school_id, unnest([
        (name, 'number', as_number(cell) IS NULL),
        (name, 'precision', abs(as_number(cell)) >= 100000000)
    ])
    FROM fee_line_texts UNPIVOT (
        cell FOR name IN (term1, term2, term3, term4, total_fee_paid, discount_concession, exempted, total_fee_due, fine)
    )
)
SELECT table_name, sheet_id, row_no, school_id, finding[1] AS column_name, finding[2] AS rule
FROM checked
WHERE finding[3]
