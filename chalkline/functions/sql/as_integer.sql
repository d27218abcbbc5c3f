CASE WHEN as_number($1) % 1 = 0 THEN as_number($1)::BIGINT END
