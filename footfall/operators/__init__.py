"""``DataFrame -> DataFrame`` operators: selection, series, profiles, statistics, maps, quality."""
