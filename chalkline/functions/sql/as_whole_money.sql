trunc(as_money(replace($1, ',', '')))::BIGINT
