SELECT timestamp, regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1) AS log_day FROM bronze_requests
