SELECT * EXCLUDE (markup),
    as_text(regexp_extract(markup, '(?i)^<table[^>]*\sclass=["'']([^"'']*)', 1)) AS css_class,
    regexp_extract_all(markup, '(?is)<tr\b.*?</tr>') AS trs,
    cell_texts(regexp_extract_all(coalesce(trs[1], ''), '(?is)<th\b[^>]*>(.*?)</th>', 1)) AS headers
FROM (
    SELECT * EXCLUDE (html, found), unnest(found) AS markup, generate_subscripts(found, 1)::INTEGER AS table_no
    FROM (SELECT *, regexp_extract_all(html, '(?is)<table\b.*?</table>') AS found FROM report_pages)
)
