WITH {rows:log_lines}, hosts AS (
  SELECT load_month,
    lower(regexp_extract(regexp_extract(value, '"([^"]*)"[ \t\n\x0B\f\r]+"[^"]*"[ \t\n\x0B\f\r]*$', 1), '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1)) AS referer_host
  FROM log_lines_rows WHERE load_month IS NOT NULL
), counts AS (
  SELECT load_month, referer_host, count(*) AS requests FROM hosts WHERE referer_host <> '' GROUP BY 1, 2
), ranked AS (
  SELECT load_month, CAST(row_number() OVER (PARTITION BY load_month ORDER BY requests DESC, referer_host ASC) AS INTEGER) AS rank,
    referer_host, requests FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
