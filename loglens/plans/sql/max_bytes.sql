SELECT CAST(max(size) AS BIGINT) AS max_bytes FROM bronze_requests
