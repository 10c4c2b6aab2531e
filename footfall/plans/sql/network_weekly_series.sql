WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT signal_id, address,
       CAST(CAST(ts AS DATE) + CAST(6 - (isodow(CAST(ts AS DATE)) - 1) AS INTEGER) AS TIMESTAMP) AS ts,
       CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume
FROM hourly GROUP BY 1, 2, 3
