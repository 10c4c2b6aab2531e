WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT DISTINCT ts, date_trunc('hour', ts) AS hour_label, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS day_label,
       CAST(CAST(ts AS DATE) + CAST(6 - (isodow(CAST(ts AS DATE)) - 1) AS INTEGER) AS TIMESTAMP) AS week_label,
       CAST(last_day(CAST(ts AS DATE)) AS TIMESTAMP) AS month_label,
       CAST(make_date(year(ts), 12, 31) AS TIMESTAMP) AS year_label
FROM hourly
