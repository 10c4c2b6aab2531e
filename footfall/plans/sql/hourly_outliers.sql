WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
, v AS (SELECT signal_id, volume, row_number() OVER (PARTITION BY signal_id ORDER BY volume) - 1 AS i,
                     count(*) OVER (PARTITION BY signal_id) AS n FROM hourly WHERE volume IS NOT NULL),
pos AS (SELECT DISTINCT signal_id, n, greatest(least(n * 0.25 - 0.5, n - 1), 0) AS p1, greatest(least(n * 0.75 - 0.5, n - 1), 0) AS p3 FROM v),
qs AS (
  SELECT pos.signal_id,
    min(CASE WHEN i = floor(p1) THEN volume END) + (min(CASE WHEN i = ceil(p1) THEN volume END) - min(CASE WHEN i = floor(p1) THEN volume END)) * (p1 - floor(p1)) AS q1,
    min(CASE WHEN i = floor(p3) THEN volume END) + (min(CASE WHEN i = ceil(p3) THEN volume END) - min(CASE WHEN i = floor(p3) THEN volume END)) * (p3 - floor(p3)) AS q3
  FROM v JOIN pos USING (signal_id) GROUP BY pos.signal_id, p1, p3
)
SELECT h.signal_id, h.ts, h.phase, h.volume, qs.q1, qs.q3
FROM hourly h JOIN qs USING (signal_id)
WHERE h.volume < qs.q1 - 1.5 * (qs.q3 - qs.q1) OR h.volume > qs.q3 + 1.5 * (qs.q3 - qs.q1)
