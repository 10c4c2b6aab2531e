WITH daily AS (
  SELECT signal_id, address, city, lat, lon,
         CAST(try_strptime(ts, '%Y-%m-%d') AS TIMESTAMP) AS ts,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_daily
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
)
, ds AS (SELECT city, CAST(ts AS DATE) d, coalesce(sum(volume), 0.0) v FROM daily WHERE city IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT city, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM ds GROUP BY city)
SELECT cal.city, CAST(month(cal.d) AS INTEGER) AS month, round_even(avg(coalesce(v, 0.0)), 0) AS avg_volume
FROM cal LEFT JOIN ds USING (city, d) GROUP BY 1, 2
