WITH base AS (
  SELECT ip, path, timestamp, CASE WHEN regexp_full_match(status, '[+-]?[0-9]+') THEN TRY_CAST(status AS INTEGER) END AS code, CAST(size AS BIGINT) AS size FROM bronze_requests
), ips AS (
  SELECT ip AS key, count(*) AS value FROM base GROUP BY ip ORDER BY value DESC, key ASC NULLS LAST LIMIT 10
), endpoints AS (
  SELECT path AS key, count(*) AS value FROM base WHERE NOT regexp_matches(path, '\.([cC][sS][sS]|[jJ][sS]|[hH][tT][mM][lL]|[pP][nN][gG]|[jJ][pP][gG]|[jJ][pP][eE][gG]|[gG][iI][fF]|[iI][cC][oO]|[pP][hH][pP]|[tT][xX][tT])($|\?)') GROUP BY path ORDER BY value DESC, key ASC NULLS LAST LIMIT 6
), scalars AS (
  SELECT count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS distinct_ips,
         count(DISTINCT nullif(regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1), '')) AS distinct_days,
         CAST(sum(size) AS BIGINT) AS total_bytes, max(size) AS max_bytes,
         min(CASE WHEN size > 0 THEN size END) AS min_bytes, CAST(round_even(sum(size)::DOUBLE / count(size), 0) AS BIGINT) AS avg_bytes
  FROM base
), weekday AS (
  SELECT dayname(CASE WHEN regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1) <> '' THEN CAST(try_strptime(regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1), '%d/%b/%Y') AS DATE) END) AS key, count(*) AS value FROM base WHERE code BETWEEN 400 AND 499
  GROUP BY 1 ORDER BY value DESC, key ASC NULLS LAST LIMIT 1
)
SELECT 'top_ips' AS metric, CAST(row_number() OVER (ORDER BY value DESC, key ASC NULLS LAST) AS INTEGER) AS rank, key, value FROM ips
UNION ALL
SELECT 'top_endpoints', CAST(row_number() OVER (ORDER BY value DESC, key ASC NULLS LAST) AS INTEGER), key, value FROM endpoints
UNION ALL SELECT 'distinct_ips', NULL, NULL, CAST(distinct_ips AS BIGINT) FROM scalars
UNION ALL SELECT 'distinct_days', NULL, NULL, CAST(distinct_days AS BIGINT) FROM scalars
UNION ALL SELECT 'total_bytes', NULL, NULL, total_bytes FROM scalars
UNION ALL SELECT 'max_bytes', NULL, NULL, max_bytes FROM scalars
UNION ALL SELECT 'min_bytes', NULL, NULL, min_bytes FROM scalars
UNION ALL SELECT 'avg_bytes', NULL, NULL, avg_bytes FROM scalars
UNION ALL SELECT 'top_client_error_weekday', 1, key, value FROM weekday
