SELECT * FROM {{ screened_requests }} WHERE reason IS NOT NULL
