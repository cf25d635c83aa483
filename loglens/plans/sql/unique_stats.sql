SELECT count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS distinct_ips, count(DISTINCT nullif(regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1), '')) AS distinct_days FROM bronze_requests
