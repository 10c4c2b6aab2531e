WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT min(ts) AS first_ts, max(ts) AS last_ts, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day
FROM hourly WHERE address IN (SELECT address FROM signal_sites WHERE county = 'Bristlecone')
