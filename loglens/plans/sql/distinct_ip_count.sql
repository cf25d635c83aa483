SELECT count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS distinct_ips FROM bronze_requests
