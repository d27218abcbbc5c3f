WITH legs AS (
    SELECT *, list_transform(cells, lambda x: nullif(x, '')) AS c,
        list_filter(range(1, len(names) + 1), lambda place: names[place] = 'amount') AS amounts
    FROM page_rows
    WHERE report_kind = 'payments' AND table_no = 1 AND row_no > 1 AND array_to_string(cells, '') <> ''
)
SELECT page_id, row_no, school_id, as_integer(c[list_position(names, 'sno')]) AS sno,
    c[list_position(names, 'admno')] AS adm_no, c[list_position(names, 'payment id')] AS payment_id,
    c[list_position(names, 'account')] AS account_name, c[list_position(names, 'status')] AS posting_status,
    as_number(c[amounts[1]]) AS term_amount, as_slashed_date(c[list_position(names, 'created')]) AS created,
    as_slashed_date(c[list_position(names, 'settled')]) AS settled,
    nullif(as_slashed_date(c[list_position(names, 'refund on')]), DATE '1970-01-01') AS refund_on,
    c[list_position(names, 'receipt no')] AS receipt_no, as_number(c[amounts[2]]) AS received_amount,
    as_slashed_date(c[list_position(names, 'date added')]) AS date_added,
    as_number(c[list_position(names, 'difference')]) AS difference,
    c[list_position(names, 'difference')] IS NOT NULL AND difference IS DISTINCT FROM 0 AS is_mismatch
FROM legs
