WITH known AS (SELECT DISTINCT * FROM signal_sites),
missing AS (
  SELECT address, city, lat, lon FROM ped_hourly ANTI JOIN known USING (address)
  UNION ALL SELECT address, city, lat, lon FROM ped_daily ANTI JOIN known USING (address)
),
places AS (
  SELECT address, lat, lon, row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, lat, lon) AS n
  FROM missing WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY address, lat, lon
),
cities AS (
  SELECT address, city, row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, city) AS n
  FROM missing WHERE city IS NOT NULL GROUP BY address, city
),
counties AS (
  SELECT city, county, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, county) AS n
  FROM known WHERE city IS NOT NULL AND county IS NOT NULL GROUP BY city, county
)
SELECT address, city, county, lat, lon, 'catalog' AS source FROM known
UNION ALL
SELECT a.address, c.city, k.county, p.lat, p.lon, 'feed' FROM (SELECT DISTINCT address FROM missing) a
LEFT JOIN places p ON p.address = a.address AND p.n = 1 LEFT JOIN cities c ON c.address = a.address AND c.n = 1
LEFT JOIN counties k ON k.city = c.city AND k.n = 1
