SELECT * REPLACE (
        as_number(amount) AS amount, as_number(txn_charges) AS txn_charges, as_number(gst_18) AS gst_18,
        as_number(sb_cess) AS sb_cess, as_number(krishi_kalyan_cess) AS krishi_kalyan_cess,
        as_number(total_chargeable) AS total_chargeable, as_number(net_amount_to_be_paid) AS net_amount_to_be_paid,
        as_time(txn_date) AS txn_date, as_time(settlement_date) AS settlement_date
    ),
    udfex5 AS adm_no,
    description IS NOT DISTINCT FROM 'TRANSACTION IS SUCCESSFUL' AS succeeded
FROM (
    SELECT export_id, row_no, school_id, as_text(COLUMNS(* EXCLUDE (export_id, row_no, school_id, landed_at)))
    FROM gateway_rows
)
WHERE txn_id IS NOT NULL
