SELECT request_id, strftime(start_date, '%Y-%m-%d') AS start_text, strftime(start_date, '%b %d, %Y') AS start_label,
       CAST(epoch(CAST(start_date AS TIMESTAMP)) * 1000 AS BIGINT) AS start_ms,
       CAST(epoch(CAST(start_date AS TIMESTAMP)) * 1000 AS BIGINT) + 86400000 AS next_day_ms,
       strftime(timezone('UTC', submitted_at), '%Y-%m-%d %H:%M:%S') AS submitted_text
FROM report_requests
