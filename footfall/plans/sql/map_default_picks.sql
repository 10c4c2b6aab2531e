WITH rings AS (SELECT area_id, coordinates[1] AS ring FROM study_areas),
pairs AS (
  SELECT r.area_id, s.address, s.city, s.county, s.lon AS x, s.lat AS y, r.ring
  FROM rings r CROSS JOIN signal_sites s
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
),
tested AS (
  SELECT area_id, address, city, county, x, y,
    len(list_filter(range(1, len(ring)), lambda i:
        ((ring[i][2] > y) <> (ring[i + 1][2] > y))
        AND (((ring[i + 1][1] - ring[i][1]) * (y - ring[i][2]) - (x - ring[i][1]) * (ring[i + 1][2] - ring[i][2]))
             * (ring[i + 1][2] - ring[i][2]) > 0))) % 2 = 1 AS odd,
    len(list_filter(range(1, len(ring)), lambda i:
        ((ring[i + 1][1] - ring[i][1]) * (y - ring[i][2]) - (x - ring[i][1]) * (ring[i + 1][2] - ring[i][2])) = 0
        AND x >= least(ring[i][1], ring[i + 1][1]) AND x <= greatest(ring[i][1], ring[i + 1][1])
        AND y >= least(ring[i][2], ring[i + 1][2]) AND y <= greatest(ring[i][2], ring[i + 1][2]))) > 0 AS on_edge
  FROM pairs
),
inside AS (SELECT * FROM tested WHERE odd AND NOT on_edge)
, reqs AS (SELECT * FROM report_requests),
clicked AS (
  SELECT DISTINCT r.request_id, s.address, 'click' AS source
  FROM reqs r JOIN signal_sites s ON s.lat = r.click_lat AND s.lon = r.click_lon
  WHERE r.click_lat IS NOT NULL AND r.click_lon IS NOT NULL
    AND (list_contains(r.areas, 'All') OR list_contains(r.areas, s.city) OR list_contains(r.areas, s.county))
),
drawn AS (
  SELECT DISTINCT r.request_id, i.address, 'area' AS source
  FROM reqs r JOIN inside i ON i.area_id = r.area_id
  WHERE NOT (r.click_lat IS NOT NULL AND r.click_lon IS NOT NULL)
    AND (list_contains(r.areas, 'All') OR list_contains(r.areas, i.city) OR list_contains(r.areas, i.county))
)
SELECT * FROM clicked UNION SELECT * FROM drawn
