-- The complete object that a text begins with: its shortest beginning that is JSON.
CASE
    WHEN NOT regexp_matches($1, '^[ \t\r\n]*\{') THEN NULL
    WHEN {{ is_strict_json($1) }} THEN $1
    ELSE [
        list_filter(
            [array_to_string(pieces[:n], '}') || '}' FOR n IN range(1, len(pieces))],
            lambda beginning: {{ is_strict_json(beginning) }}
        )[1]
        FOR pieces IN [string_split({{ double_quoted($1) }}, '}')]
    ][1]
END
