SELECT * FROM load_sectioned_receipts
