WITH reqs AS (SELECT * FROM report_requests),
membership AS (
  SELECT DISTINCT address, city, county, lat, lon, area FROM (
    SELECT address, city, county, lat, lon, unnest([city, county, 'All']) AS area FROM signal_sites
  ) WHERE area IS NOT NULL
),
area_catalog AS (
  SELECT DISTINCT r.request_id, m.address
  FROM (SELECT request_id, unnest(areas) AS area FROM reqs) r JOIN membership m ON m.area = r.area
),
selection AS (
  SELECT DISTINCT a.request_id, a.address FROM area_catalog a JOIN reqs r USING (request_id)
  WHERE list_contains(r.addresses, 'All')
  UNION
  SELECT DISTINCT p.request_id, p.address
  FROM (SELECT request_id, unnest(addresses) AS address FROM reqs WHERE NOT list_contains(addresses, 'All')) p
  JOIN area_catalog a ON a.request_id = p.request_id AND a.address = p.address
)
,
valid AS (
  SELECT * FROM reqs
  WHERE end_date >= start_date
    AND dataset IN ('recent', 'historical')
    AND time_unit IN ('Hour', 'Day', 'Week', 'Month', 'Year')
    AND (phase = 'All' OR regexp_full_match(phase, 'Phase -?[0-9]+'))
    AND NOT (dataset = 'historical' AND time_unit = 'Hour')
    AND NOT (dataset = 'historical' AND phase <> 'All')
),
targets AS (
  SELECT s.request_id, s.address, v.dataset, v.start_date, v.end_date, v.time_unit,
         CASE WHEN v.phase = 'All' THEN NULL ELSE TRY_CAST(substr(v.phase, 7) AS DOUBLE) END AS phase_n
  FROM selection s JOIN valid v USING (request_id)
),
feeds AS (
  SELECT 'recent' AS dataset, signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
  UNION ALL
  SELECT 'historical', signal_id, address, city, lat, lon, CAST(try_strptime(ts, '%Y-%m-%d') AS TIMESTAMP), NULL,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END
  FROM ped_daily
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
),
req_rows AS (
  SELECT t.request_id, t.time_unit, f.*
  FROM feeds f JOIN targets t ON f.dataset = t.dataset AND f.address = t.address
  WHERE f.ts >= CAST(t.start_date AS TIMESTAMP) AND f.ts < CAST(t.end_date + 1 AS TIMESTAMP) - INTERVAL 1 MICROSECOND
    AND (f.dataset = 'historical' OR (t.phase_n IS NULL AND f.phase >= 0) OR f.phase = t.phase_n)
),
points AS (
  SELECT request_id, lat, lon, coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0) AS volume,
    6371008.8 * (lon + 111.5) * cos(radians(39.5)) * pi() / 180 AS x, 6371008.8 * (lat - 39.5) * pi() / 180 AS y
  FROM req_rows WHERE lat IS NOT NULL AND lon IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL
  GROUP BY request_id, lat, lon, address, city, signal_id, ts
),
cubes AS (SELECT *, (sqrt(3) * x - y) / 150 AS q, 2 * y / 150 AS r, -(sqrt(3) * x - y) / 150 - 2 * y / 150 AS s FROM points),
rounded AS (SELECT *, floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(s + 0.5) AS rs FROM cubes),
moved AS (SELECT *, abs(rq - q) AS dq, abs(rr - r) AS dr, abs(rs - s) AS ds FROM rounded),
cells AS (
  SELECT request_id, volume,
    CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END AS BIGINT) AS q,
    CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -rq - rs ELSE rr END AS BIGINT) AS r
  FROM moved
),
binned AS (SELECT request_id, q, r, count(*) AS points, sum(volume) AS volume FROM cells GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY request_id ORDER BY volume RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
         count(*) OVER (PARTITION BY request_id) AS n
  FROM binned
)
SELECT request_id, q, r, points, CAST(volume AS DOUBLE) AS volume, CAST(volume AS DOUBLE) / points AS mean_volume,
  len([k FOR k IN [1, 2, 3, 4, 5] IF 6 * (m - 1) >= k * (n - 1)]) AS class
FROM ranked
