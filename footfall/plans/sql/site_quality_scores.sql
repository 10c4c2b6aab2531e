WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
),
cov AS (
  SELECT signal_id, count(*) AS rows, count(*) FILTER (WHERE volume IS NULL) AS nulls,
         date_diff('day', CAST(min(ts) AS DATE), CAST(max(ts) AS DATE)) + 1 AS span,
         count(DISTINCT CAST(ts AS DATE)) AS days
  FROM hourly GROUP BY 1
),
rep AS (
  SELECT signal_id, sum(copies - 1) AS extra FROM (
    SELECT signal_id, count(*) AS copies FROM ped_hourly
    GROUP BY signal_id, address, city, lat, lon, ts, phase, volume HAVING count(*) > 1
  ) GROUP BY 1
),
v AS (SELECT signal_id, volume, row_number() OVER (PARTITION BY signal_id ORDER BY volume) - 1 AS i,
             count(*) OVER (PARTITION BY signal_id) AS n FROM hourly WHERE volume IS NOT NULL),
pos AS (SELECT DISTINCT signal_id, n, greatest(least(n * 0.25 - 0.5, n - 1), 0) AS p1,
               greatest(least(n * 0.75 - 0.5, n - 1), 0) AS p3 FROM v),
qs AS (
  SELECT pos.signal_id, any_value(pos.n) AS n,
    min(CASE WHEN i = floor(p1) THEN volume END) + (min(CASE WHEN i = ceil(p1) THEN volume END) - min(CASE WHEN i = floor(p1) THEN volume END)) * (p1 - floor(p1)) AS q1,
    min(CASE WHEN i = floor(p3) THEN volume END) + (min(CASE WHEN i = ceil(p3) THEN volume END) - min(CASE WHEN i = floor(p3) THEN volume END)) * (p3 - floor(p3)) AS q3
  FROM v JOIN pos USING (signal_id) GROUP BY pos.signal_id, p1, p3
),
outl AS (
  SELECT h.signal_id, count(*) AS outliers FROM hourly h JOIN qs USING (signal_id)
  WHERE h.volume < qs.q1 - 1.5 * (qs.q3 - qs.q1) OR h.volume > qs.q3 + 1.5 * (qs.q3 - qs.q1) GROUP BY 1
),
conf AS (
  SELECT signal_id FROM ped_hourly GROUP BY 1
  HAVING count(DISTINCT coalesce(address, '\u0000null')) > 1 OR count(DISTINCT coalesce(city, '\u0000null')) > 1
      OR count(DISTINCT (coalesce(CAST(lat AS VARCHAR), 'null'), coalesce(CAST(lon AS VARCHAR), 'null'))) > 1
),
s AS (
  SELECT cov.signal_id, cov.rows, cov.nulls / cov.rows AS null_share,
         coalesce(rep.extra, 0) / cov.rows AS repeat_share,
         coalesce(outl.outliers, 0) / coalesce(qs.n, NULL) AS outlier_raw,
         (cov.span - cov.days) / cov.span AS missing_day_share,
         conf.signal_id IS NOT NULL AS conflict
  FROM cov LEFT JOIN rep USING (signal_id) LEFT JOIN outl USING (signal_id)
  LEFT JOIN qs USING (signal_id) LEFT JOIN conf USING (signal_id)
)
SELECT signal_id, rows, null_share, repeat_share, coalesce(outlier_raw, 0.0) AS outlier_share, missing_day_share, conflict,
       (1 - null_share) * (1 - repeat_share) * (1 - coalesce(outlier_raw, 0.0)) * (1 - missing_day_share) AS score
FROM s
