WITH sections AS (
    SELECT page_id, school_id, academic_year_id,
        'Account Name:' || unnest(string_split(split_part(html, 'CANCELLED RECEIPTS', 1), 'Account Name:')[2:]) AS body
    FROM report_pages
    WHERE report_kind = 'receipts' AND academic_year_id IS NOT NULL
),
opened AS (
    SELECT *, list_transform(regexp_split_to_array(body, '</?[A-Za-z][^>]*>|[\r\n]'), lambda x: decoded(x)) AS lines,
        regexp_extract_all(regexp_extract(body, '(?is)<table\b.*?</table>'), '(?is)<tr\b.*?</tr>') AS trs
    FROM sections
),
tagged AS (
    SELECT page_id, school_id, academic_year_id,
        split_part(list_filter(lines, lambda x: contains(x, 'Account Name'))[-1], ':', -1) AS account_name,
        split_part(list_filter(lines, lambda x: contains(x, 'Payment Mode'))[-1], ':', -1) AS payment_mode,
        cell_texts(regexp_extract_all(lower(trs[1]), '(?s)<th\b[^>]*>(.*?)</th>', 1)) AS headers,
        unnest(trs[2:]) AS tr
    FROM opened
),
named AS (
    SELECT *, cell_texts(regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1)) AS cells,
        CASE WHEN len(headers) > 0 THEN headers ELSE [
            's.no', 'receipt no.', 'class/sec', 'student number', 'student name', 'date added', '-', 'activity fee',
            'term fee 1', 'term fee 2', 'total received amount'
        ] END AS names
    FROM tagged
)
SELECT page_id, school_id, academic_year_id, cells[1] AS sno, cells[list_position(names, 'student number')] AS adm_no,
    as_date(cells[list_position(names, 'date added')]) AS paid_on,
    as_number(replace(cells[list_position(names, 'total received amount')], ',', '')) AS received_amount,
    coalesce(as_text(account_name), 'Unknown') AS account_name,
    coalesce(as_text(payment_mode), 'Unknown') AS payment_mode
FROM named
WHERE sno NOT IN ('', '0', 'Total', 'Totals') AND adm_no <> '' AND cells[list_position(names, 'student name')] <> ''
    AND received_amount >= 400
