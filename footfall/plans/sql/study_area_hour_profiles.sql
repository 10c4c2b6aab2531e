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
, members AS (SELECT DISTINCT area_id, address FROM inside),
hourly AS (
  SELECT address, timezone('UTC', ts) AS ts, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume FROM ped_hourly
),
x AS (
  SELECT m.area_id, CAST(h.ts AS DATE) AS d, hour(h.ts) AS hr, coalesce(sum(h.volume), 0.0) AS v
  FROM hourly h JOIN members m USING (address) GROUP BY 1, 2, 3
)
SELECT area_id, CAST(hr AS INTEGER) AS hour, round_even(avg(v), 0) AS avg_volume FROM x GROUP BY 1, 2
