WITH hourly AS (
  SELECT timezone('UTC', ts) AS ts, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume FROM ped_hourly
),
x AS (
  SELECT CAST(ts AS DATE) AS d, hour(ts) AS hr, coalesce(sum(volume), 0.0) AS v FROM hourly GROUP BY 1, 2
)
SELECT CAST(quarter(d) AS INTEGER) AS quarter, CAST(hr AS INTEGER) AS hour, round_even(avg(v), 0) AS avg_volume
FROM x GROUP BY 1, 2
