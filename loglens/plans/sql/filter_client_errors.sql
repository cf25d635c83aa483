SELECT * FROM bronze_requests WHERE CASE WHEN regexp_full_match(status, '[+-]?[0-9]+') THEN TRY_CAST(status AS INTEGER) END BETWEEN 400 AND 499
