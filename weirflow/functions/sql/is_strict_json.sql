-- DuckDB also takes trailing commas, NaN and Infinity, which JSON does not.
json_valid($1) AND NOT (
    regexp_matches($1, '(?i),\s*[}\]]|nan|inf')
    AND regexp_matches(regexp_replace($1, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
)
