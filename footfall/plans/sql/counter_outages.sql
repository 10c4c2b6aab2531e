WITH counts AS (
  SELECT signal_id, timezone('UTC', ts)::DATE AS day, volume FROM ped_hourly
  UNION ALL SELECT signal_id, timezone('UTC', ts)::DATE, volume FROM ped_live
),
latest AS (SELECT max(day) AS day FROM counts),
seen AS (SELECT DISTINCT signal_id, day FROM counts WHERE volume IS NOT NULL AND NOT isnan(volume)),
silent AS (
  SELECT f.signal_id, f.day FROM (
    SELECT signal_id, unnest(generate_series(CAST(min(seen.day) AS TIMESTAMP), (SELECT CAST(day AS TIMESTAMP) FROM latest), INTERVAL 1 DAY))::DATE AS day
    FROM seen GROUP BY signal_id
  ) f ANTI JOIN seen ON seen.signal_id = f.signal_id AND seen.day = f.day
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY signal_id ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT signal_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, max(day) = (SELECT day FROM latest) AS ongoing
FROM runs GROUP BY signal_id, run
