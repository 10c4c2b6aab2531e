WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
), daily AS (
  SELECT signal_id, address, city, lat, lon,
         CAST(try_strptime(ts, '%Y-%m-%d') AS TIMESTAMP) AS ts,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_daily
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
), h AS (
  SELECT signal_id, CAST(ts AS DATE) AS day, coalesce(sum(volume), 0.0) AS hourly_volume FROM hourly
  WHERE year(ts) = 2022 GROUP BY 1, 2
),
d AS (
  SELECT signal_id, CAST(ts AS DATE) AS day, coalesce(sum(volume), 0.0) AS daily_volume FROM daily
  WHERE year(ts) = 2022 GROUP BY 1, 2
)
SELECT signal_id, day, hourly_volume, daily_volume, daily_volume - hourly_volume AS diff,
       daily_volume / nullif(hourly_volume, 0) AS ratio
FROM h FULL OUTER JOIN d USING (signal_id, day)
