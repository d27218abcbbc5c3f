SELECT school_id, txn_id, adm_no, amount, txn_date, export_id, row_no FROM transactions WHERE succeeded
