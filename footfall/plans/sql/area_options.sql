SELECT 1 AS position, 'All' AS option
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY option) AS INTEGER), option FROM (
  SELECT DISTINCT city AS option FROM signal_sites WHERE city IS NOT NULL
  UNION ALL
  SELECT DISTINCT county FROM signal_sites WHERE county IS NOT NULL
)
