SELECT signal_id, address, city, lat, lon, ts, phase, volume, count(*) AS copies
FROM ped_hourly GROUP BY ALL HAVING count(*) > 1
