SELECT * REPLACE (as_text(academic_year) AS academic_year) FROM academic_years
