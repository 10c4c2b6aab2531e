WITH deliveries AS (
  SELECT signal_id, timezone('UTC', ts)::DATE AS day, ts, phase, delivered_at,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         timezone('UTC', delivered_at) > timezone('UTC', ts)::DATE + INTERVAL 8 DAY AS too_late
  FROM ped_live
),
applied AS (
  SELECT signal_id, day, volume,
         row_number() OVER (PARTITION BY signal_id, ts, phase ORDER BY delivered_at DESC, volume DESC NULLS LAST) AS n
  FROM deliveries WHERE NOT too_late
),
sums AS (SELECT signal_id, day, sum(volume) AS volume, count(*) AS counts FROM applied WHERE n = 1 GROUP BY 1, 2),
days AS (SELECT signal_id, day, count(*) FILTER (too_late) AS too_late FROM deliveries GROUP BY 1, 2)
SELECT signal_id, day, coalesce(volume, 0) AS volume, coalesce(counts, 0) AS counts, too_late
FROM days LEFT JOIN sums USING (signal_id, day)
