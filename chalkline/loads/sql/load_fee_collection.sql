SELECT row_number() OVER (ORDER BY page_id, table_no, row_no) AS id, school_id, academic_year_id,
    nullif(cells[2], '') AS adm_no, as_whole_money(cells[if(len(cells) = 11, 6, 7)]) AS total_fees,
    as_whole_money(cells[-3]) AS total_fee_paid, as_whole_money(cells[-2]) AS discount_concession,
    as_whole_money(cells[-1]) AS total_due
FROM page_rows
JOIN years USING (academic_year_id)
WHERE report_kind = 'collection' AND 'b-t' IN regexp_split_to_array(css_class, '\s+') AND row_no > 1
    AND NOT starts_with(cells[1], 'Total') AND len(cells) = if(academic_year = '2024-25', 11, 13)
