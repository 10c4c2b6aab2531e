WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT signal_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS hours,
       count(DISTINCT CAST(ts AS DATE)) AS days_with_data,
       (date_diff('day', CAST(min(ts) AS DATE), CAST(max(ts) AS DATE)) + 1) - count(DISTINCT CAST(ts AS DATE)) AS missing_days,
       count(*) FILTER (WHERE volume IS NULL) AS null_volumes, count(*) AS rows
FROM hourly GROUP BY 1
