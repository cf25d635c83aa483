SELECT dayname(CASE WHEN regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1) <> '' THEN CAST(try_strptime(regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1), '%d/%b/%Y') AS DATE) END) AS weekday, count(*) AS error_count FROM bronze_requests WHERE CASE WHEN regexp_full_match(status, '[+-]?[0-9]+') THEN TRY_CAST(status AS INTEGER) END BETWEEN 400 AND 499 GROUP BY 1
