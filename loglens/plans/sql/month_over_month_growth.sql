WITH {rows:log_lines}, monthly AS (
  SELECT load_month, count(*) AS requests FROM log_lines_rows WHERE load_month IS NOT NULL GROUP BY 1
)
SELECT m.load_month, m.requests, p.requests AS prev_requests, m.requests / p.requests - 1 AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.load_month = strftime(CAST(m.load_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
