SELECT school_id, academic_year_id, class_no, c.class_label, count(*) AS strength,
    count(*) FILTER (lower(gender) = 'male') AS n_male, count(*) FILTER (lower(gender) = 'female') AS n_female
FROM ledger
LEFT JOIN classes c USING (class_no)
GROUP BY ALL
