try_strptime(regexp_extract($1, '^(19|20)\d\d-\d\d?-\d\d?$'), '%Y-%m-%d')::DATE
