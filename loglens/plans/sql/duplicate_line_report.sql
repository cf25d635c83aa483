SELECT log_file, line_no, count(*) AS copies, count(DISTINCT value) AS distinct_values
FROM log_lines GROUP BY log_file, line_no HAVING count(*) > 1
