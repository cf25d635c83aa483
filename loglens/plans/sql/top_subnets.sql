WITH {rows:log_lines}, nets AS (
  SELECT split_part(ip, '.', 1) || '.' || split_part(ip, '.', 2) || '.' || split_part(ip, '.', 3) || '.0/24' AS subnet, ip
  FROM log_lines_rows WHERE regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])')
), counts AS (
  SELECT subnet, count(*) AS requests, count(DISTINCT ip) AS distinct_ips FROM nets GROUP BY subnet
  ORDER BY requests DESC, subnet ASC LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, subnet ASC) AS INTEGER) AS rank, subnet, requests, distinct_ips FROM counts
