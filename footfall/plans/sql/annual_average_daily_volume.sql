WITH days AS (
  SELECT signal_id, CAST(ts AS DATE) AS day, sum(volume) AS volume
  FROM (SELECT DISTINCT * FROM ped_daily
        WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
          AND NOT isnan(volume))
  GROUP BY 1, 2
),
months AS (
  SELECT signal_id, year(day) AS year, isodow(day) AS dow, month(day) AS month, avg(volume) AS volume
  FROM days GROUP BY ALL
),
weekdays AS (SELECT signal_id, year, dow, avg(volume) AS volume FROM months GROUP BY ALL),
spans AS (
  SELECT signal_id, year(day) AS year, count(*) AS days, count(DISTINCT month(day)) AS months,
         count(DISTINCT isodow(day)) AS weekdays
  FROM days GROUP BY ALL
)
SELECT signal_id, year, avg(volume) AS annual_average, any_value(days) AS days, any_value(months) AS months,
       any_value(weekdays) AS weekdays
FROM weekdays JOIN spans USING (signal_id, year) GROUP BY 1, 2
