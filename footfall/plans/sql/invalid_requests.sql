SELECT request_id, reason FROM (
  SELECT request_id, 'dates_reversed' AS reason FROM report_requests WHERE end_date < start_date
  UNION ALL SELECT request_id, 'bad_dataset' FROM report_requests WHERE dataset NOT IN ('recent', 'historical') OR dataset IS NULL
  UNION ALL SELECT request_id, 'bad_unit' FROM report_requests WHERE time_unit NOT IN ('Hour', 'Day', 'Week', 'Month', 'Year') OR time_unit IS NULL
  UNION ALL SELECT request_id, 'bad_phase' FROM report_requests WHERE NOT (phase = 'All' OR regexp_full_match(phase, 'Phase -?[0-9]+'))
  UNION ALL SELECT request_id, 'hour_in_historical' FROM report_requests WHERE dataset = 'historical' AND time_unit = 'Hour'
  UNION ALL SELECT request_id, 'phase_in_historical' FROM report_requests WHERE dataset = 'historical' AND phase <> 'All'
)
