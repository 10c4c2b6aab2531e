WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
, m AS (SELECT DISTINCT county, address FROM signal_sites WHERE county IS NOT NULL),
x AS (SELECT m.county, CAST(h.ts AS DATE) d, hour(h.ts) hr, coalesce(sum(h.volume), 0.0) v
      FROM hourly h JOIN m USING (address) GROUP BY 1, 2, 3)
SELECT county, CAST(hr AS INTEGER) AS hour, round_even(avg(v), 0) AS avg_volume FROM x GROUP BY 1, 2
