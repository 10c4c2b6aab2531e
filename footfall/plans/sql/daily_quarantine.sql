SELECT *, CASE WHEN ts IS NULL THEN 'missing_day'
               WHEN ts = '' THEN 'empty_day'
               WHEN NOT regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_day_format'
               ELSE 'impossible_date' END AS reason
FROM ped_daily
WHERE ts IS NULL OR NOT regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(ts, '%Y-%m-%d') IS NULL
