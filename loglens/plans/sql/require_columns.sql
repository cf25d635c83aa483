SELECT * FROM bronze_requests
