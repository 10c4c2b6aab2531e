WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
, p AS (SELECT signal_id, phase, coalesce(sum(volume), 0.0) AS volume FROM hourly GROUP BY 1, 2)
SELECT signal_id, phase, volume, volume / nullif(sum(volume) OVER (PARTITION BY signal_id), 0) AS share FROM p
