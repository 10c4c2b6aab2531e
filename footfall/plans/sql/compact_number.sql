WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT signal_id, total,
  CASE WHEN total >= 1e9 THEN printf('%.1f', total / 1e9) || ' B'
       WHEN total >= 1e6 THEN printf('%.1f', total / 1e6) || ' M'
       WHEN total >= 1e3 THEN printf('%.1f', total / 1e3) || ' K'
       ELSE printf('%.1f', total) END AS label
FROM (SELECT signal_id, CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS total FROM hourly GROUP BY 1)
