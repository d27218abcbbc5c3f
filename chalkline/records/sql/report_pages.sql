SELECT page_id, school_id, landed_at, as_text(report_kind) AS report_kind,
    regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS html,
    (
        SELECT min(academic_year_id) FROM years
        WHERE portal_code::VARCHAR = regexp_extract(stripped(url), '[?&]academic_years_id=([^&#]*)', 1)
    ) AS academic_year_id
FROM portal_pages
