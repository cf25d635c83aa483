WITH {rows:log_lines}
SELECT log_date, CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
  count(*) AS requests
FROM log_lines_rows WHERE status IS NOT NULL GROUP BY 1, 2
