SELECT school_id, adm_no, mark_date, count(*) AS n_files,
    min(file_id) AS leftmost_file_id, first(mark ORDER BY file_id) AS leftmost_mark,
    first(file_id ORDER BY strength, mark, file_id) AS best_file_id, first(mark ORDER BY strength, mark) AS best_mark
FROM file_marks
GROUP BY ALL
HAVING count(DISTINCT coalesce(mark, '')) > 1
