SELECT CAST(min(CASE WHEN size > 0 THEN size END) AS BIGINT) AS min_bytes FROM bronze_requests
