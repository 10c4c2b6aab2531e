WITH sel_sites AS (SELECT DISTINCT address FROM signal_sites WHERE county = 'Bristlecone'),
hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
),
map_rows AS (
  SELECT * FROM hourly
  WHERE address IN (SELECT address FROM sel_sites)
    AND ts >= TIMESTAMP '2022-03-01 00:00:00' AND ts < TIMESTAMP '2022-08-31 23:59:59.999999'
    AND phase >= 0
),
points AS (
  SELECT lat, lon, address, city, signal_id, ts, coalesce(sum(volume), 0.0) AS volume
  FROM map_rows
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL
  GROUP BY ALL
),
proj AS (
  SELECT volume,
         6371008.8 * (lon - (-111.5)) * cos(radians(39.5)) * pi() / 180 AS x,
         6371008.8 * (lat - 39.5) * pi() / 180 AS y
  FROM points
),
axial AS (
  SELECT volume, (sqrt(3) * x - y) / (3 * 50.0) AS q, 2 * y / (3 * 50.0) AS r FROM proj
),
rounded AS (
  SELECT volume, q, r, -q - r AS s, floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(-q - r + 0.5) AS rs FROM axial
),
cells AS (
  SELECT volume,
         CAST(CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN -rr - rs ELSE rq END AS BIGINT) AS q,
         CAST(CASE WHEN NOT (abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s))
                        AND abs(rr - r) > abs(rs - s) THEN -rq - rs ELSE rr END AS BIGINT) AS r
  FROM rounded
),
bins AS (
  SELECT q, r, count(*) AS points, sum(volume) AS volume, avg(volume) AS mean_volume FROM cells GROUP BY q, r
)
SELECT * FROM bins
