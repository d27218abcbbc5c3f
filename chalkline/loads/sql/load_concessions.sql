WITH named AS (
    SELECT *, cells[list_position(names[:8], 'student number')] AS adm_no,
        cells[list_position(names[:8], 'date')] AS written,
        cells[list_position(names[:8], 'discount given')] AS discount
    FROM page_rows
    WHERE report_kind = 'concessions' AND academic_year_id IS NOT NULL
        AND 'table_view' IN regexp_split_to_array(css_class, '\s+') AND row_no > 1 AND len(cells) >= 8
)
SELECT row_number() OVER (ORDER BY academic_year_id, page_id, table_no, row_no) AS id, school_id, academic_year_id,
    adm_no, coalesce(as_iso_date(written), as_date(written), as_slashed_date(written)) AS granted_on,
    as_money(discount) AS discount_given
FROM named
WHERE adm_no <> '' AND granted_on IS NOT NULL
