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
SELECT arg_min(signal_id, (ts, signal_id)) AS signal_id, strftime(date_trunc('hour', ts), '%Y-%m-%d %H:%M:%S') AS ts,
       CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume,
       arg_min(city, (ts, signal_id, city)) FILTER (WHERE city IS NOT NULL) AS city,
       arg_min(lat, (ts, signal_id, lat)) FILTER (WHERE lat IS NOT NULL) AS lat,
       arg_min(lon, (ts, signal_id, lon)) FILTER (WHERE lon IS NOT NULL) AS lon
FROM sel GROUP BY address, date_trunc('hour', ts)
