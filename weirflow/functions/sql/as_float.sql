CASE WHEN regexp_matches($1, '^-?\d') THEN try_cast($1 ->> '$' AS FLOAT) END
