SELECT * FROM (
  SELECT signal_id, count(DISTINCT coalesce(address, '\u0000null')) AS addresses,
         count(DISTINCT coalesce(city, '\u0000null')) AS cities,
         count(DISTINCT (coalesce(CAST(lat AS VARCHAR), 'null'), coalesce(CAST(lon AS VARCHAR), 'null'))) AS positions
  FROM ped_hourly GROUP BY 1
) WHERE addresses > 1 OR cities > 1 OR positions > 1
