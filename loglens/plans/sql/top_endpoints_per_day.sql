WITH {rows:log_lines}, counts AS (
  SELECT log_date, path, count(*) AS requests FROM log_lines_rows WHERE log_date IS NOT NULL AND NOT regexp_matches(path, '\.([cC][sS][sS]|[jJ][sS]|[hH][tT][mM][lL]|[pP][nN][gG]|[jJ][pP][gG]|[jJ][pP][eE][gG]|[gG][iI][fF]|[iI][cC][oO]|[pP][hH][pP]|[tT][xX][tT])($|\?)') GROUP BY 1, 2
), ranked AS (
  SELECT log_date, CAST(row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, path ASC NULLS LAST) AS INTEGER) AS rank, path, requests FROM counts
)
SELECT * FROM ranked WHERE rank <= 3
