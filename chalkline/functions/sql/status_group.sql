CASE
    WHEN $1 ILIKE 'total paid' THEN 'Paid'
    WHEN regexp_full_match(lower($1), '(1 term|2 terms|3 terms)( paid)?') THEN 'Partially Paid'
    WHEN $1 ILIKE 'not paid' THEN 'Not Paid'
    WHEN $1 ILIKE 'rte' THEN 'RTE'
    WHEN $1 ILIKE 'exempted' THEN 'Exempted'
    ELSE 'Unknown'
END
