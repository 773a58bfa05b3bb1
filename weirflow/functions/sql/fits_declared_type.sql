-- Whether a JSON value is non-null once it is read as the row's declared_type.
CASE declared_type
    WHEN 'INTEGER' THEN {{ as_integer($1) }} IS NOT NULL
    WHEN 'FLOAT' THEN {{ as_float($1) }} IS NOT NULL
    WHEN 'BOOLEAN' THEN {{ as_boolean($1) }} IS NOT NULL
    WHEN 'DATE' THEN {{ as_date($1) }} IS NOT NULL
    WHEN 'DATETIME' THEN {{ as_datetime($1) }} IS NOT NULL
    ELSE ($1 ->> '$') IS NOT NULL
END
