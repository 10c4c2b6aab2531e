WITH reqs AS (SELECT * FROM report_requests),
membership AS (
  SELECT DISTINCT address, city, county, lat, lon, area FROM (
    SELECT address, city, county, lat, lon, unnest([city, county, 'All']) AS area FROM signal_sites
  ) WHERE area IS NOT NULL
),
area_catalog AS (
  SELECT DISTINCT r.request_id, m.address
  FROM (SELECT request_id, unnest(areas) AS area FROM reqs) r JOIN membership m ON m.area = r.area
),
selection AS (
  SELECT DISTINCT a.request_id, a.address FROM area_catalog a JOIN reqs r USING (request_id)
  WHERE list_contains(r.addresses, 'All')
  UNION
  SELECT DISTINCT p.request_id, p.address
  FROM (SELECT request_id, unnest(addresses) AS address FROM reqs WHERE NOT list_contains(addresses, 'All')) p
  JOIN area_catalog a ON a.request_id = p.request_id AND a.address = p.address
)
,
valid AS (
  SELECT * FROM reqs
  WHERE end_date >= start_date
    AND dataset IN ('recent', 'historical')
    AND time_unit IN ('Hour', 'Day', 'Week', 'Month', 'Year')
    AND (phase = 'All' OR regexp_full_match(phase, 'Phase -?[0-9]+'))
    AND NOT (dataset = 'historical' AND time_unit = 'Hour')
    AND NOT (dataset = 'historical' AND phase <> 'All')
),
targets AS (
  SELECT s.request_id, s.address, v.dataset, v.start_date, v.end_date, v.time_unit,
         CASE WHEN v.phase = 'All' THEN NULL ELSE TRY_CAST(substr(v.phase, 7) AS DOUBLE) END AS phase_n
  FROM selection s JOIN valid v USING (request_id)
),
feeds AS (
  SELECT 'recent' AS dataset, signal_id, address, timezone('UTC', ts) AS ts, phase,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ped_hourly
  UNION ALL
  SELECT 'historical', signal_id, address, CAST(try_strptime(ts, '%Y-%m-%d') AS TIMESTAMP), NULL,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END
  FROM ped_daily
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ts, '%Y-%m-%d') IS NOT NULL
),
req_rows AS (
  SELECT t.request_id, t.time_unit, f.*
  FROM feeds f JOIN targets t ON f.dataset = t.dataset AND f.address = t.address
  WHERE f.ts >= CAST(t.start_date AS TIMESTAMP) AND f.ts < CAST(t.end_date + 1 AS TIMESTAMP)
    AND (t.phase_n IS NULL OR f.phase = t.phase_n)
)
SELECT request_id, signal_id, CAST(round_even(coalesce(sum(CAST(volume AS DECIMAL(28,6))), 0), 0) AS DOUBLE) AS volume FROM req_rows GROUP BY 1, 2
