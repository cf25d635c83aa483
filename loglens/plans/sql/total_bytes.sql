SELECT CAST(sum(size) AS BIGINT) AS total_bytes FROM bronze_requests
