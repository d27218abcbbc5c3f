SELECT academic_year, min(academic_year_id) AS academic_year_id FROM years GROUP BY academic_year
