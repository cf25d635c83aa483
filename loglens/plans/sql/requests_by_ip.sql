SELECT ip, count(*) AS requests FROM bronze_requests GROUP BY ip
