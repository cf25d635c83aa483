SELECT * FROM bronze_requests WHERE NOT regexp_matches(path, '\.([cC][sS][sS]|[jJ][sS]|[hH][tT][mM][lL]|[pP][nN][gG]|[jJ][pP][gG]|[jJ][pP][eE][gG]|[gG][iI][fF]|[iI][cC][oO]|[pP][hH][pP]|[tT][xX][tT])($|\?)')
