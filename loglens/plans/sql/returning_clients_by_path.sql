WITH {rows:log_lines}, {rows:july_lines}, used AS (
  SELECT path, ip, load_month FROM log_lines_rows WHERE is_parsed AND load_month IS NOT NULL
  UNION SELECT path, ip, load_month FROM july_lines_rows WHERE is_parsed AND load_month IS NOT NULL
), seen AS (
  SELECT path, ip, CAST(load_month || '-01' AS DATE) AS m FROM used
  WHERE NOT regexp_matches(path, '(?i)\.(css|js|html|png|jpg|jpeg|gif|ico|php|txt)($|\?)')
), both_scopes AS (
  SELECT path, ip, m FROM seen UNION SELECT NULL, ip, m FROM seen
), months AS (
  SELECT DISTINCT m FROM seen
), pairs AS (
  SELECT DISTINCT path, months.m FROM both_scopes b JOIN months ON months.m = b.m OR months.m = b.m + INTERVAL 1 MONTH
), firsts AS (
  SELECT path, ip, min(m) AS first_month FROM both_scopes GROUP BY path, ip
), here AS (
  SELECT b.path, b.m, count(*) AS clients, count(*) FILTER (f.first_month = b.m) AS new_clients, count(p.ip) AS returned
  FROM both_scopes b JOIN firsts f ON f.ip = b.ip AND f.path IS NOT DISTINCT FROM b.path
  LEFT JOIN both_scopes p ON p.ip = b.ip AND p.path IS NOT DISTINCT FROM b.path AND p.m = b.m - INTERVAL 1 MONTH
  GROUP BY b.path, b.m
)
SELECT pairs.path, strftime(pairs.m, '%Y-%m') AS load_month, coalesce(h.clients, 0) AS clients, coalesce(h.returned, 0) AS returned,
  coalesce(h.new_clients, 0) AS new_clients, coalesce(before.clients, 0) - coalesce(h.returned, 0) AS lost
FROM pairs LEFT JOIN here h ON h.m = pairs.m AND h.path IS NOT DISTINCT FROM pairs.path
LEFT JOIN here before ON before.m = pairs.m - INTERVAL 1 MONTH AND before.path IS NOT DISTINCT FROM pairs.path
