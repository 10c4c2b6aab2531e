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
)
SELECT * FROM map_rows
