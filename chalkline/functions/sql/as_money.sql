coalesce(as_number($1), 0)
