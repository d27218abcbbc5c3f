SELECT school_id, adm_no, student_name, gender, mother_name, father_name, pen_number, dob, phone_no, religion, caste,
    sub_caste, second_lang, remarks, student_aadhar, father_aadhar, mother_aadhar, apaar_id
FROM roster_lines
QUALIFY row_number() OVER (
    PARTITION BY school_id, adm_no
    ORDER BY mother_name, father_name, academic_year_id, class_no, gender, student_name, sheet_id, row_no
) = 1
