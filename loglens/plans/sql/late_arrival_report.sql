WITH {rows:log_lines}, delays AS (
  SELECT load_month, (epoch_us(timezone('UTC', received_at)) - epoch_us(event_time)) / 3.6e9 AS hours
  FROM log_lines_rows WHERE event_time IS NOT NULL
)
SELECT load_month, count(*) AS rows, count(*) FILTER (WHERE hours > 24) AS late_rows, max(hours) AS max_delay_hours
FROM delays GROUP BY load_month
