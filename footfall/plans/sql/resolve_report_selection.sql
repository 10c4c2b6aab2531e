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
SELECT request_id, address FROM selection
