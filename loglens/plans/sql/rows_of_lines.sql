-- Typed request rows of a table of raw lines, as the stored table holds them,
-- plus the written day. The line grammar is the library's, written for RE2
-- with Java's classes spelled out: \s is [ \t\n\x0B\f\r] and '.' stops at any
-- line terminator. {source} names the raw-line table.
{source}_parsed AS (
  SELECT log_file, line_no, received_at, value,
    regexp_matches(value, '^([^ \t\n\x0B\f\r]+)[^\n\r\x{85}\x{2028}\x{2029}]*\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\][^\n\r\x{85}\x{2028}\x{2029}]*"([0-9A-Za-z_]+)[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)[^"]*"[ \t\n\x0B\f\r]+([0-9]+)[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)') AS is_parsed,
    regexp_extract(value, '^([^ \t\n\x0B\f\r]+)[^\n\r\x{85}\x{2028}\x{2029}]*\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\][^\n\r\x{85}\x{2028}\x{2029}]*"([0-9A-Za-z_]+)[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)[^"]*"[ \t\n\x0B\f\r]+([0-9]+)[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)',
      ['ip', 'timestamp', 'method', 'path', 'status', 'size']) AS g
  FROM {source}
),
{source}_typed AS (
  SELECT log_file, line_no, received_at, value,
    g.ip AS ip, g.timestamp AS timestamp, g.method AS method, g.path AS path,
    g.status AS status_text, g.size AS size_text,
    CASE WHEN regexp_full_match(g.status, '[+-]?[0-9]+') THEN TRY_CAST(g.status AS INTEGER) END AS status,
    CASE WHEN g.size = '-' THEN CAST(0 AS BIGINT)
         WHEN regexp_full_match(g.size, '[+-]?[0-9]+') THEN TRY_CAST(g.size AS BIGINT) END AS size,
    CASE WHEN regexp_full_match(g.timestamp, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
         THEN timezone('UTC', try_strptime(g.timestamp, '%d/%b/%Y:%H:%M:%S %z')) END AS event_time,
    regexp_extract(g.timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1) AS log_day,
    is_parsed
  FROM {source}_parsed
),
{source}_rows AS (
  SELECT *,
    strftime(event_time, '%Y-%m') AS load_month,
    CASE WHEN log_day <> '' THEN CAST(try_strptime(log_day, '%d/%b/%Y') AS DATE) END AS log_date
  FROM {source}_typed
),
{source}_rows_dated AS (
  SELECT *, dayname(log_date) AS weekday FROM {source}_rows
)
