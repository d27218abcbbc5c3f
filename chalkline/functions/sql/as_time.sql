try_strptime(regexp_extract($1, '^\d\d?-[A-Za-z]{3}-(19|20)\d\d \d\d:\d\d:\d\d$'), '%d-%b-%Y %H:%M:%S')
