nullif(stripped($1), '')
