WITH days AS (
  SELECT  signal_id, CAST(ts AS DATE) AS day, sum(volume) AS volume
  FROM (SELECT DISTINCT * FROM ped_daily
        WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
          AND NOT isnan(volume))
  GROUP BY ALL
),
dated AS (SELECT *, year(day) AS year, month(day) AS month, isodow(day) AS dow FROM days),
by_month AS (SELECT signal_id, year, month, dow, avg(volume) AS volume FROM dated GROUP BY ALL),
by_dow AS (SELECT signal_id, year, dow, avg(volume) AS volume FROM by_month GROUP BY ALL),
years AS (SELECT signal_id, year, avg(volume) AS annual_average FROM by_dow GROUP BY ALL),
spans AS (SELECT signal_id, year, count(DISTINCT month) AS months, count(DISTINCT dow) AS dows FROM dated GROUP BY ALL),
whole AS (SELECT signal_id, year, annual_average FROM years JOIN spans USING (signal_id, year) WHERE months = 12 AND dows = 7 AND annual_average > 0),
factors AS (
  SELECT year, month, dow, avg(volume / annual_average) AS factor FROM by_month JOIN whole USING (signal_id, year) GROUP BY ALL
)
SELECT signal_id, year, count(*) AS days, count(*) FILTER (factor > 0) AS used_days, avg(volume / factor) FILTER (factor > 0) AS estimate
FROM (FROM dated ANTI JOIN whole USING (signal_id, year)) LEFT JOIN factors USING (year, month, dow) GROUP BY 1, 2
