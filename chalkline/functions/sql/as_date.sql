try_strptime(regexp_extract($1, '^\d\d?-\d\d?-(19|20)\d\d$'), '%d-%m-%Y')::DATE
