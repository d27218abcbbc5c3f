TRY_CAST(regexp_extract($1, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(12, 2))::DECIMAL(18, 2)
