CASE
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
    THEN try_strptime($1, '%Y-%m-%d %H:%M:%S.%g')
END
