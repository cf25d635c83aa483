WITH ips AS (
  SELECT ip AS key, count(*) AS requests FROM bronze_requests GROUP BY ip ORDER BY requests DESC, ip ASC NULLS LAST LIMIT 10
), endpoints AS (
  SELECT path AS key, count(*) AS requests FROM bronze_requests WHERE NOT regexp_matches(path, '\.([cC][sS][sS]|[jJ][sS]|[hH][tT][mM][lL]|[pP][nN][gG]|[jJ][pP][gG]|[jJ][pP][eE][gG]|[gG][iI][fF]|[iI][cC][oO]|[pP][hH][pP]|[tT][xX][tT])($|\?)') GROUP BY path ORDER BY requests DESC, path ASC NULLS LAST LIMIT 6
)
SELECT 'ips' AS list, CAST(row_number() OVER (ORDER BY requests DESC, key ASC NULLS LAST) AS INTEGER) AS rank, key, requests FROM ips
UNION ALL
SELECT 'endpoints' AS list, CAST(row_number() OVER (ORDER BY requests DESC, key ASC NULLS LAST) AS INTEGER) AS rank, key, requests FROM endpoints
