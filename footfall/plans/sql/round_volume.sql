WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT DISTINCT volume, round_even(volume, 0) AS rounded,
       format('{:,}', CAST(round_even(volume, 0) AS BIGINT)) AS label
FROM hourly WHERE volume IS NOT NULL
