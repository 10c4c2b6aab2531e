WITH arrivals AS (
  SELECT delivered_at, max(max(ts)) OVER (ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM ped_live GROUP BY delivered_at
),
delays AS (
  SELECT signal_id, (epoch_us(delivered_at) - epoch_us(ts) - 3600000000) / 3600000000 AS delay,
         greatest(coalesce(epoch_us(latest) - epoch_us(ts), 0), 0) / 3600000000 AS lag
  FROM ped_live JOIN arrivals USING (delivered_at)
)
SELECT signal_id, count(*) AS deliveries, quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay,
       max(delay) AS max_delay, count(*) FILTER (lag > 0) AS behind, max(lag) AS max_lag
FROM delays GROUP BY signal_id
