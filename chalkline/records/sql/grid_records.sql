SELECT file_id, row_no, h.school_id, h.academic_year, days, list_transform(cells, lambda x: as_text(x)) AS texts,
    texts[list_position(names, 'Students Number')] AS adm_no,
    texts[list_position(names, 'Class')] AS class_label,
    texts[list_position(names, 'Present Days')] AS printed_present,
    texts[list_position(names, 'Absent Days')] AS printed_absent
FROM file_records
JOIN grid_headers h USING (file_id)
WHERE row_no > 1 AND adm_no IS NOT NULL
