SELECT *, coalesce(list_position(['A', 'P', 'H', 'TC'], mark), 5) AS strength
FROM (SELECT school_id, adm_no, file_id, unnest(days) AS mark_date, unnest(texts) AS mark FROM grid_records)
WHERE mark_date IS NOT NULL AND is_valid_student(adm_no)
QUALIFY row_number() OVER (PARTITION BY school_id, adm_no, mark_date, file_id ORDER BY strength, mark) = 1
