WITH {rows:log_lines}, counts AS (
  SELECT path, count(*) AS errors FROM log_lines_rows WHERE status BETWEEN 400 AND 499 GROUP BY path
  ORDER BY errors DESC, path ASC NULLS LAST LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY errors DESC, path ASC NULLS LAST) AS INTEGER) AS rank, path, errors FROM counts
