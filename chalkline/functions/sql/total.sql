coalesce(sum($1), 0)::DECIMAL(18, 2)
