SELECT page_id, table_no, row_no, css_class, headers, cells FROM page_rows WHERE len(cells) > 0
