WITH daily AS (
  SELECT signal_id, address, city, lat, lon,
         CAST(try_strptime(ts, '%Y-%m-%d') AS TIMESTAMP) AS ts,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_daily
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
)
SELECT * FROM daily
