WITH old AS (
  SELECT log_file, line_no, value, count(*) AS n FROM log_lines
  WHERE log_file IN (SELECT log_file FROM reload_lines) GROUP BY ALL
), new AS (
  SELECT log_file, line_no, value, count(*) AS n FROM reload_lines GROUP BY ALL
)
SELECT log_file, line_no, value,
  CASE WHEN (log_file, line_no) NOT IN (SELECT (log_file, line_no) FROM old) THEN 'added'
       WHEN (log_file, line_no) NOT IN (SELECT (log_file, line_no) FROM new) THEN 'removed'
       WHEN old.n IS NULL OR new.n IS NULL THEN 'changed' ELSE 'repeats' END AS change,
  coalesce(old.n, 0) AS old_copies, coalesce(new.n, 0) AS new_copies
FROM old FULL JOIN new USING (log_file, line_no, value)
WHERE old.n IS DISTINCT FROM new.n
