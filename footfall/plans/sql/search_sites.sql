SELECT DISTINCT address FROM signal_sites WHERE starts_with(lower(address), lower('UNION DEPOT'))
