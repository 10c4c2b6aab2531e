WITH spans AS (
  SELECT signal_id, lat, lon, min(timezone('UTC', ts)) AS first_ts, max(timezone('UTC', ts)) AS last_ts, count(*) AS rows
  FROM ped_hourly WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3
)
SELECT signal_id, CAST(row_number() OVER (PARTITION BY signal_id ORDER BY first_ts, lat, lon) AS INTEGER) AS position_no,
       lat, lon, first_ts, last_ts, rows
FROM spans WHERE signal_id IN (SELECT signal_id FROM spans GROUP BY 1 HAVING count(*) > 1)
