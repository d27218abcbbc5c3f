SELECT unnest(['headed', 'headerless', 'tab']) AS file_form, sheet_id, row_no, school_id, academic_year_id, adm_no,
    student_name, dob, class_no, phone_no, remarks
FROM roster_lines
