WITH {rows:log_lines}, counts AS (
  SELECT load_month, ip, count(*) AS requests FROM log_lines_rows WHERE load_month IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT load_month, CAST(row_number() OVER (PARTITION BY load_month ORDER BY requests DESC, ip ASC NULLS LAST) AS INTEGER) AS rank, ip, requests FROM counts
)
SELECT * FROM ranked WHERE rank <= 3
