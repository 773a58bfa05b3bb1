CASE
    WHEN regexp_full_match($1, '-?\d+') THEN 'integer'
    WHEN json_type($1) = 'DOUBLE' THEN 'fraction'
    WHEN json_type($1) = 'VARCHAR' THEN 'string'
    ELSE lower(json_type($1))
END
