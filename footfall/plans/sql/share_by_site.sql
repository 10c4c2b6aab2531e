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
, t AS (SELECT signal_id, CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume FROM sel GROUP BY 1)
SELECT signal_id, volume, volume / nullif((SELECT sum(volume) FROM t), 0) AS share FROM t
