$1 <> '786' AND NOT regexp_matches($1, '^[A-Za-z]')
