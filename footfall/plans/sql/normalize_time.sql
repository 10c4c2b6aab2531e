SELECT request_id, CAST(start_date AS TIMESTAMP) AS start_ts,
       CAST(end_date AS TIMESTAMP) + INTERVAL 86399999999 MICROSECOND AS end_ts,
       timezone('UTC', submitted_at) AS submitted_utc
FROM report_requests
