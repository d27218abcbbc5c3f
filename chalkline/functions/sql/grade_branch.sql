CASE WHEN $1 BETWEEN 1 AND 3 THEN 1 WHEN $1 BETWEEN 4 AND 8 THEN 2 WHEN $1 BETWEEN 9 AND 13 THEN 3 ELSE 0 END
