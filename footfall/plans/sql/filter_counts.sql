WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT * FROM hourly
WHERE address IN (SELECT address FROM signal_sites WHERE county = 'Bristlecone')
  AND ts >= TIMESTAMP '2022-03-01' AND ts < TIMESTAMP '2022-04-01' AND phase = 4
