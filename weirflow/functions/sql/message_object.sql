-- A message as a JSON object that holds only the last of a repeated name; null if it is no object.
[
    CASE
        WHEN list_unique(json_keys(sent)) = len(json_keys(sent)) THEN sent::JSON
        ELSE to_json(map_from_entries(list_filter(
            list_zip(json_keys(sent), json_extract(sent, '$.*')),
            lambda member, place: NOT list_contains(json_keys(sent)[place + 1:], member[1])
        )))
    END
    FOR sent IN [{{ leading_object($1) }}] IF sent IS NOT NULL
][1]
