CASE WHEN regexp_full_match($1, '-?\d{1,12}(\.\d{1,6})?') THEN $1::DECIMAL(18, 6) END
