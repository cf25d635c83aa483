WITH {rows:log_lines}, pairs AS (
  SELECT DISTINCT ip, log_date FROM log_lines_rows WHERE is_parsed AND log_date IS NOT NULL
), firsts AS (SELECT ip, min(log_date) AS first_day FROM pairs GROUP BY ip)
SELECT p.log_date, (SELECT count(*) FROM firsts f WHERE f.first_day = p.log_date) AS new_ips, count(*) AS active_ips
FROM pairs p GROUP BY p.log_date
