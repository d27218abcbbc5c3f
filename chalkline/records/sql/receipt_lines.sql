SELECT * FROM receipt_cells
WHERE width IN (11, 12) AND receipt_no IS NOT NULL AND paid_on IS NOT NULL AND academic_year_id IS NOT NULL
