WITH {rows:log_lines}
SELECT ip, timestamp, method, path, status, size, event_time, load_month, is_parsed FROM log_lines_rows
UNION ALL
SELECT ip, timestamp, method, path, status, size, event_time, strftime(event_time, '%Y-%m') AS load_month, is_parsed
FROM (
  SELECT ip, timestamp, method, path, CAST(size AS BIGINT) AS size, ip <> '' AS is_parsed,
    CASE WHEN regexp_full_match(status, '[+-]?[0-9]+') THEN TRY_CAST(status AS INTEGER) END AS status,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
         THEN timezone('UTC', try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z')) END AS event_time
  FROM bronze_requests
)
