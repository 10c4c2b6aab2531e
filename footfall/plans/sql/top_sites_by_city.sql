WITH hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
)
SELECT city, CAST(rank AS INTEGER) AS rank, signal_id, volume FROM (
  SELECT city, signal_id, volume, row_number() OVER (PARTITION BY city ORDER BY volume DESC, signal_id) AS rank FROM (
    SELECT city, signal_id, CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume FROM hourly WHERE city IS NOT NULL GROUP BY 1, 2
  )
) WHERE rank <= 5
