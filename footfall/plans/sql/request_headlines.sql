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
per_address AS (
  SELECT 'recent' AS dataset, address, sum(CASE WHEN isnan(volume) THEN NULL ELSE volume END) AS v FROM ped_hourly GROUP BY 2
  UNION ALL
  SELECT 'historical', address, sum(CASE WHEN isnan(volume) THEN NULL ELSE volume END) FROM ped_daily GROUP BY 2
),
agg AS (
  SELECT t.request_id, coalesce(sum(p.v), 0.0) AS total, count(*) AS sites
  FROM targets t JOIN per_address p ON p.dataset = t.dataset AND p.address = t.address
  GROUP BY 1
)
SELECT request_id, total, sites,
  CASE WHEN total >= 1e9 THEN printf('%.1f', total / 1e9) || ' B'
       WHEN total >= 1e6 THEN printf('%.1f', total / 1e6) || ' M'
       WHEN total >= 1e3 THEN printf('%.1f', total / 1e3) || ' K'
       ELSE printf('%.1f', total) END AS total_label,
  CASE WHEN sites >= 1000 THEN printf('%.1f', sites / 1e3) || ' K' ELSE CAST(sites AS VARCHAR) END AS sites_label
FROM agg
