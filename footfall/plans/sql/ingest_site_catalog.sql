SELECT DISTINCT * FROM signal_sites
