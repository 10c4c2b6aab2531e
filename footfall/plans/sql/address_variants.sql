WITH fed AS (
  SELECT address, count(*) AS rows FROM (SELECT address FROM ped_hourly UNION ALL SELECT address FROM ped_daily) GROUP BY 1
),
cat AS (SELECT DISTINCT address FROM signal_sites),
unmatched AS (SELECT * FROM fed WHERE address NOT IN (SELECT address FROM cat))
SELECT u.address, c.address AS catalog_address, u.rows
FROM unmatched u
JOIN cat c ON lower(trim(regexp_replace(u.address, '\s+', ' ', 'g'))) = lower(trim(regexp_replace(c.address, '\s+', ' ', 'g')))
