WITH sel_sites AS (SELECT DISTINCT address FROM signal_sites WHERE county = 'Bristlecone'),
hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
),
sel AS (
  SELECT * FROM hourly
  WHERE address IN (SELECT address FROM sel_sites)
    AND ts >= TIMESTAMP '2022-03-01 00:00:00' AND ts < TIMESTAMP '2022-09-01 00:00:00'
)
SELECT CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, CAST(hr AS INTEGER) AS hour,
       round_even(avg(v), 0) AS avg_volume FROM (
  SELECT CAST(ts AS DATE) d, hour(ts) hr, coalesce(sum(volume), 0.0) v FROM sel GROUP BY 1, 2
) GROUP BY 1, 2
