WITH daily AS (
  SELECT signal_id, address, city, lat, lon,
         CAST(try_strptime(ts, '%Y-%m-%d') AS TIMESTAMP) AS ts,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_daily
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
),
sel AS (
  SELECT * FROM daily
  WHERE address IN (SELECT address FROM signal_sites
                    WHERE city IN ('Juniper', 'Larkspur City') OR county IN ('Juniper', 'Larkspur City'))
    AND ts >= TIMESTAMP '2019-01-01' AND ts <= TIMESTAMP '2021-12-31'
)
, daily_sum AS (SELECT CAST(ts AS DATE) d, coalesce(sum(volume), 0.0) v FROM sel GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily_sum)
SELECT cal.d AS day, coalesce(v, 0.0) AS volume FROM cal LEFT JOIN daily_sum USING (d)
