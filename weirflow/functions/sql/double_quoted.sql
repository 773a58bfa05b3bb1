-- A text with its single-quoted strings respelt in double quotes.
array_to_string(list_transform(
    regexp_extract_all($1, $$(?s)(?:"(?:[^"\\]|\\.)*"|[^"'])+|'(?:[^'\\]|\\.)*'|.$$),
    lambda token: CASE
        WHEN token NOT LIKE $$'%'$$ THEN token
        ELSE '"' || array_to_string(list_transform(
            regexp_extract_all(token[2:-2], $$(?s)\\.|.$$),
            lambda piece: CASE piece WHEN '"' THEN '\"' WHEN $$\'$$ THEN $$'$$ ELSE piece END
        ), '') || '"'
    END
), '')
