WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT city, CAST(ts AS DATE) AS day, CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume,
       count(DISTINCT signal_id) AS signals
FROM hourly WHERE city IS NOT NULL GROUP BY 1, 2
