SELECT report_kind, coalesce(array_to_string(headers, '|'), '') AS layout, count(*) AS n_tables,
    count(DISTINCT page_id) AS n_pages, count(DISTINCT school_id) AS n_schools,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM page_tables
GROUP BY ALL
