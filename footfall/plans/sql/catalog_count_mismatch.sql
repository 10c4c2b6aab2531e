WITH fed AS (
  SELECT address, count(*) AS n FROM (SELECT address FROM ped_hourly UNION ALL SELECT address FROM ped_daily) GROUP BY 1
),
cat AS (SELECT address, count(*) AS n FROM signal_sites GROUP BY 1)
SELECT address, 'counts_only' AS side, n AS rows FROM fed WHERE address NOT IN (SELECT address FROM cat)
UNION ALL
SELECT address, 'catalog_only', n FROM cat WHERE address NOT IN (SELECT address FROM fed)
