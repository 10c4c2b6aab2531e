SELECT * FROM ped_hourly WHERE address IN (SELECT address FROM signal_sites WHERE county = 'Bristlecone')
