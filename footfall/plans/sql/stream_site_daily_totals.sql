WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT signal_id, address, CAST(ts AS DATE) AS day, coalesce(sum(volume), 0.0) AS volume, count(*) AS rows
FROM hourly GROUP BY 1, 2, 3
