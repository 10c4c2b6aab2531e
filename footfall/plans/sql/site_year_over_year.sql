WITH daily AS (
  SELECT signal_id, address, city, lat, lon,
         CAST(try_strptime(ts, '%Y-%m-%d') AS TIMESTAMP) AS ts,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_daily
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
)
, y AS (
  SELECT signal_id, CAST(year(ts) AS INTEGER) AS year, CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume,
         count(DISTINCT CAST(ts AS DATE)) AS days
  FROM daily GROUP BY 1, 2
)
SELECT a.signal_id, a.year, a.volume, a.days, b.volume AS prev_volume,
       (a.volume - b.volume) / nullif(b.volume, 0) AS change
FROM y a LEFT JOIN y b ON a.signal_id = b.signal_id AND b.year = a.year - 1
