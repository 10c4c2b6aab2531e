WITH live AS (
  SELECT * REPLACE (timezone('UTC', ts) AS ts, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume),
    row_number() OVER (PARTITION BY signal_id, ts, phase ORDER BY delivered_at DESC, CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST,
      address DESC NULLS LAST, city DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS n
  FROM ped_live
),
hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
),
merged AS (
  SELECT signal_id, address, city, lat, lon, ts, phase, volume FROM live WHERE n = 1
  UNION ALL
  SELECT * FROM hourly h WHERE NOT EXISTS (
    SELECT 1 FROM live l WHERE l.signal_id = h.signal_id AND l.ts = h.ts AND l.phase IS NOT DISTINCT FROM h.phase)
)
SELECT *, ts::DATE AS day FROM merged WHERE ts::DATE > (SELECT max(ts)::DATE FROM merged) - 365
