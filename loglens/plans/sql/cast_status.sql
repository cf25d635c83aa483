SELECT status, CASE WHEN regexp_full_match(status, '[+-]?[0-9]+') THEN TRY_CAST(status AS INTEGER) END AS status_code FROM bronze_requests
