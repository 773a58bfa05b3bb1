-- The field of `message` with that name, else the first whose name differs in case or underscores.
coalesce(
    message ->> $1,
    list_sort([
        member FOR member IN list_zip(json_keys(message), json_extract(message, '$.*'))
        IF (member[2] ->> '$') IS NOT NULL
            AND {{ ascii_lower(replace(member[1], '_', '')) }} = replace($1, '_', '')
    ])[1][2] ->> '$'
)
