SELECT 1 AS position, 'All' AS option, CAST(NULL AS INTEGER) AS phase
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY phase) AS INTEGER), 'Phase ' || phase, phase FROM (
  SELECT DISTINCT phase FROM ped_hourly
  WHERE phase IS NOT NULL AND address IN (SELECT address FROM signal_sites WHERE county = 'Bristlecone')
)
