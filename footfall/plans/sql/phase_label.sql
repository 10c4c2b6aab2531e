SELECT phase, n AS phase_number, CASE WHEN n IS NULL THEN NULL ELSE 'Phase ' || n END AS label FROM (
  SELECT DISTINCT phase,
         CASE WHEN regexp_full_match(phase, 'Phase -?[0-9]+') THEN TRY_CAST(substr(phase, 7) AS INTEGER) END AS n
  FROM report_requests
)
