WITH {rows:log_lines}, agents AS (
  SELECT ip, status, regexp_extract(value, '"[^"]*"[ \t\n\x0B\f\r]+"([^"]*)"[ \t\n\x0B\f\r]*$', 1) AS agent FROM log_lines_rows
), families AS (
  SELECT ip, status, CASE
    WHEN agent = '' OR agent = '-' THEN 'none'
    WHEN regexp_matches(lower(agent), '(bot|crawl|spider|slurp)') THEN 'crawler'
    WHEN regexp_matches(lower(agent), '(uptime|monitor|probe|pingdom|healthcheck)') THEN 'monitor'
    WHEN regexp_matches(lower(agent), '(scan|nikto|sqlmap|nmap|zgrab)') THEN 'scanner'
    WHEN regexp_matches(lower(agent), '(python|curl|wget|okhttp|java/|go-http|libwww|fetch|http-?client|axios)') THEN 'library'
    WHEN regexp_matches(agent, '^Mozilla/') THEN 'browser'
    ELSE 'other' END AS family
  FROM agents
)
SELECT family, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(*) / (SELECT count(*) FROM log_lines_rows) AS share
FROM families GROUP BY family
