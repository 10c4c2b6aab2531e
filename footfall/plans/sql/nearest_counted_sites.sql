WITH sites AS (SELECT DISTINCT address, lat, lon FROM signal_sites WHERE lat IS NOT NULL AND lon IS NOT NULL),
counted AS (SELECT address FROM ped_hourly UNION SELECT address FROM ped_daily),
pairs AS (
  SELECT s.address, s.lat, s.lon, n.address AS near_address, n.lat AS near_lat, n.lon AS near_lon,
    round(2 * 6371008.8 * asin(sqrt(pow(sin(radians(n.lat - s.lat) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - s.lon) / 2), 2))), 3) AS distance_m
  FROM (FROM sites ANTI JOIN counted USING (address)) s, (FROM sites SEMI JOIN counted USING (address)) n
)
SELECT address, lat, lon, rank, near_address, near_lat, near_lon, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY address, lat, lon ORDER BY distance_m, near_address, near_lat, near_lon) AS rank
  FROM pairs
) WHERE rank <= 3
