WITH days AS (
  SELECT city, signal_id, CAST(ts AS DATE) AS day, sum(volume) AS volume
  FROM (SELECT DISTINCT * FROM ped_daily
        WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
          AND NOT isnan(volume) AND city IS NOT NULL)
  GROUP BY ALL
),
expected AS (
  SELECT a.city, a.signal_id, a.day, any_value(a.volume) AS volume, median(b.volume) AS expected
  FROM days a JOIN days b ON a.city = b.city AND a.signal_id = b.signal_id
    AND abs(datediff('day', a.day, b.day)) IN (7, 14, 21, 28)
  GROUP BY 1, 2, 3
)
SELECT city, day, count(*) AS signals, sum(volume) AS volume, sum(expected) AS expected,
       CASE WHEN sum(expected) <> 0 THEN sum(volume) / sum(expected) END AS ratio
FROM expected GROUP BY 1, 2
