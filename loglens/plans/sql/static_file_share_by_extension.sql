WITH {rows:log_lines}
SELECT lower(regexp_extract(path, '\.([cC][sS][sS]|[jJ][sS]|[hH][tT][mM][lL]|[pP][nN][gG]|[jJ][pP][gG]|[jJ][pP][eE][gG]|[gG][iI][fF]|[iI][cC][oO]|[pP][hH][pP]|[tT][xX][tT])($|\?)', 1)) AS extension, count(*) AS requests, sum(size) AS bytes,
  count(*) / (SELECT count(*) FROM log_lines_rows) AS share
FROM log_lines_rows WHERE regexp_matches(path, '\.([cC][sS][sS]|[jJ][sS]|[hH][tT][mM][lL]|[pP][nN][gG]|[jJ][pP][gG]|[jJ][pP][eE][gG]|[gG][iI][fF]|[iI][cC][oO]|[pP][hH][pP]|[tT][xX][tT])($|\?)') GROUP BY 1
