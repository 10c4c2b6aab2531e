SELECT arg_min(request_id, (submitted_at, request_id)) AS request_id, min(submitted_at) AS submitted_at,
       count(*) AS copies, max(submitted_at) AS last_submitted_at
FROM report_requests
GROUP BY dataset, areas, addresses, click_lat, click_lon, area_id, start_date, end_date, phase, time_unit
