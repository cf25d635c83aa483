SELECT * FROM bronze_requests WHERE size > 0
