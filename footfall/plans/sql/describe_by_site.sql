WITH sel_sites AS (SELECT DISTINCT address FROM signal_sites WHERE county = 'Bristlecone'),
hourly AS (
  SELECT signal_id, address, city, lat, lon, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
),
sel AS (
  SELECT * FROM hourly
  WHERE address IN (SELECT address FROM sel_sites)
    AND ts >= TIMESTAMP '2022-03-01 00:00:00' AND ts < TIMESTAMP '2022-09-01 00:00:00'
)
, st AS (
  SELECT address, CAST(ts AS DATE) d, arg_min(signal_id, (ts, signal_id)) AS signal_id,
         CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume
  FROM sel GROUP BY 1, 2
)
SELECT signal_id, count(volume) AS count, round_even(avg(volume), 0) AS mean,
       round_even(stddev_samp(volume), 0) AS std, round_even(min(volume), 0) AS min,
       round_even(quantile_cont(volume, 0.25), 0) AS p25, round_even(quantile_cont(volume, 0.5), 0) AS p50,
       round_even(quantile_cont(volume, 0.75), 0) AS p75, round_even(max(volume), 0) AS max,
       count(*) FILTER (WHERE volume IS NULL) AS missing_count
FROM st GROUP BY 1
