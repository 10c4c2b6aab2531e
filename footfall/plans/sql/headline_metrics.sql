SELECT coalesce(sum(CASE WHEN isnan(volume) THEN NULL ELSE volume END), 0.0) AS total,
       count(DISTINCT address) AS sites
FROM ped_hourly WHERE address IN (SELECT address FROM signal_sites WHERE county = 'Bristlecone')
