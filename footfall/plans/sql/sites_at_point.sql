SELECT r.request_id, s.address, s.city, s.county
FROM report_requests r
JOIN signal_sites s ON s.lat = r.click_lat AND s.lon = r.click_lon
WHERE r.click_lat IS NOT NULL AND r.click_lon IS NOT NULL
  AND (list_contains(r.areas, 'All') OR list_contains(r.areas, s.city) OR list_contains(r.areas, s.county))
