SELECT CAST(sum(size) AS BIGINT) AS total_bytes, CAST(max(size) AS BIGINT) AS max_bytes, CAST(min(CASE WHEN size > 0 THEN size END) AS BIGINT) AS min_bytes, CAST(round_even(sum(size)::DOUBLE / count(size), 0) AS BIGINT) AS avg_bytes FROM bronze_requests
