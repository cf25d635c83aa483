WITH {rows:log_lines}
SELECT CASE WHEN size = 0 THEN CAST(0 AS BIGINT) ELSE CAST(1 AS BIGINT) << (bit_length(bin(size)) // 8 - 1) END AS bucket_low,
  count(*) AS requests, sum(size) AS bytes
FROM log_lines_rows WHERE size >= 0 GROUP BY 1
