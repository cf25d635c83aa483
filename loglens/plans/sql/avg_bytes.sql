SELECT CAST(round_even(sum(size)::DOUBLE / count(size), 0) AS BIGINT) AS avg_bytes FROM bronze_requests
