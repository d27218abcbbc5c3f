SELECT row_number() OVER (ORDER BY school_id, txn_id) AS id, school_id, adm_no, udf1 AS student_name, udf3 AS phone,
    amount, net_amount_to_be_paid, txn_date, settlement_date, description, txn_status, product,
    udfex4 AS amount_in_rupees, customer_acc_no, merchant_name, merchant_id, client_code, txn_id, merchant_txn_id,
    bank_ref_no, currency, txn_type, bank_name, recon_status, ifsc_code, merchant_type, discriminator, udf2 AS email,
    txn_charges, gst_18, sb_cess, krishi_kalyan_cess, total_chargeable, beneficiary_name, imps_status,
    settlement_type, udfex1, udfex2, udfex3, qr_transaction_type
FROM transactions
WHERE succeeded
