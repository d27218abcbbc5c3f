SELECT * EXCLUDE (tr), list_transform(headers, lambda h: lower(h)) AS names,
    cell_texts(regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1)) AS cells
FROM (SELECT * EXCLUDE (trs), unnest(trs) AS tr, generate_subscripts(trs, 1) AS row_no FROM page_tables)
