SELECT school_id, adm_no, mark_date, mark, class_label, export_id, landed_at
FROM marks
WHERE adm_no IS NOT NULL AND mark_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY school_id, adm_no, mark_date ORDER BY landed_at DESC, export_id DESC, mark, class_label
) = 1
