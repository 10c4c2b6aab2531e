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
  SELECT address, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS ts, arg_min(signal_id, (ts, signal_id)) AS signal_id,
         CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume
  FROM sel GROUP BY 1, 2
),
texts AS (
  SELECT address, ts, CAST(signal_id AS VARCHAR) AS signal_text,
         CASE WHEN volume IS NULL THEN 'nan' ELSE printf('%.1f', volume) END AS volume_text
  FROM st
)
SELECT address, ts, signal_text, volume_text,
       CASE WHEN regexp_full_match(replace(signal_text, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(replace(signal_text, ',', '.') AS DOUBLE) END AS signal_value,
       CASE WHEN regexp_full_match(replace(volume_text, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(replace(volume_text, ',', '.') AS DOUBLE) END AS volume_value
FROM texts
