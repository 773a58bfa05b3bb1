SELECT * FROM {{ scan_topic }}
