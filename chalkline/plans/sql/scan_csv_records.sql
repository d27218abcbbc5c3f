SELECT file_id, school_id, file_name, row_no, cells FROM file_records WHERE ends_with(file_name, '.csv')
