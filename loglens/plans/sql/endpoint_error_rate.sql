WITH {rows:log_lines}
SELECT path, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  (count(*) FILTER (WHERE status BETWEEN 400 AND 499) + count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM log_lines_rows WHERE NOT regexp_matches(path, '\.([cC][sS][sS]|[jJ][sS]|[hH][tT][mM][lL]|[pP][nN][gG]|[jJ][pP][gG]|[jJ][pP][eE][gG]|[gG][iI][fF]|[iI][cC][oO]|[pP][hH][pP]|[tT][xX][tT])($|\?)') GROUP BY path HAVING count(*) >= 100
