SELECT ip, count(*) AS requests FROM bronze_requests GROUP BY ip ORDER BY requests DESC, ip ASC NULLS LAST LIMIT 10
