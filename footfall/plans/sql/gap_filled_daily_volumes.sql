WITH days AS (
  SELECT signal_id, CAST(ts AS DATE) AS day, sum(volume) AS volume
  FROM (SELECT DISTINCT * FROM ped_daily
        WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
          AND NOT isnan(volume))
  GROUP BY 1, 2
),
calendar AS (
  SELECT signal_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM days GROUP BY signal_id
)
SELECT c.signal_id, c.day, coalesce(any_value(d.volume), avg(n.volume)) AS volume, any_value(d.volume) IS NULL AS estimated
FROM calendar c
LEFT JOIN days d ON d.signal_id = c.signal_id AND d.day = c.day
LEFT JOIN days n ON n.signal_id = c.signal_id AND abs(n.day - c.day) IN (7, 14, 21, 28)
GROUP BY 1, 2
