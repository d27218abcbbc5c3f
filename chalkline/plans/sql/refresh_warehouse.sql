SELECT 'students' AS table_name, count(*) AS row_count FROM load_enrolments
UNION ALL SELECT 'student_list', count(*) FROM load_student_master
UNION ALL SELECT 'fees_table', count(*) FROM load_fee_ledger
UNION ALL SELECT 'daywise_fees_collection', count(*) FROM load_sectioned_receipts
UNION ALL SELECT 'attendance_report', count(*) FROM load_attendance
UNION ALL SELECT 'fees_collection', count(*) FROM load_fee_collection
UNION ALL SELECT 'fee_concession_report', count(*) FROM load_concessions
UNION ALL SELECT 'portal_payments', count(*) FROM load_portal_payments
UNION ALL SELECT 'gateway_transactions', count(*) FROM load_gateway_transactions
