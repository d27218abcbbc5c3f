list_transform(
    [replace(regexp_replace($1, 'ICSE \((.*?)\)', '\1', 'g'), '/', ' - ')],
    lambda label: regexp_replace(as_text(label), '^Pre KG -$', 'Pre KG')
)[1]
