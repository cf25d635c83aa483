SELECT timestamp, dayname(CASE WHEN regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1) <> '' THEN CAST(try_strptime(regexp_extract(timestamp, '([0-9]{2}/[0-9A-Za-z_]{3}/[0-9]{4})', 1), '%d/%b/%Y') AS DATE) END) AS weekday FROM bronze_requests
