WITH extensions AS (
    SELECT *, regexp_extract(lower(permission_upto), '^([a-z]+)[ .,/-]*((?:19|20)\d\d)$', ['month', 'year']) AS written
    FROM apply_fee_patches
    WHERE permission_upto IS NOT NULL
)
SELECT school_id, academic_year_id, adm_no, student_name, class_no, total_fee_due, p.fine, p.permission_upto,
    last_day(try_strptime(replace(written.month || ' ' || written.year, 'sept ', 'sep '), ['%B %Y', '%b %Y']))
        AS allowed_until,
    (end_date - allowed_until)::INTEGER AS days_overdue
FROM ledger
JOIN extensions p USING (school_id, academic_year_id, adm_no)
JOIN years USING (academic_year_id)
WHERE total_fee_due > 0 AND (days_overdue > 0 OR allowed_until IS NULL)
