SELECT avg(lat) AS centre_lat, avg(lon) AS centre_lon, min(lat) AS min_lat, min(lon) AS min_lon,
       max(lat) AS max_lat, max(lon) AS max_lon
FROM signal_sites WHERE city IN ('Bristlecone', 'Saltbrush') OR county IN ('Bristlecone', 'Saltbrush')
