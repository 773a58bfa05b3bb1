CASE WHEN json_type($1) = 'BOOLEAN' THEN ($1 ->> '$') = 'true' END
