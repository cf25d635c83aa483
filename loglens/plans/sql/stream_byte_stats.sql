WITH {rows:log_lines} SELECT sum(size) AS total_bytes, max(size) AS max_bytes, min(CASE WHEN size > 0 THEN size END) AS min_bytes, CAST(round_even(sum(size)::DOUBLE / count(size), 0) AS BIGINT) AS avg_bytes FROM log_lines_rows
