"""footfall: Spark analytics for counts recorded over time at fixed sites.

The package turns a site catalog and hourly or daily count feeds (for example
estimated pedestrian crossings at signalised intersections) into the tables a
dashboard shows: selections of sites, time series, profiles, totals,
distribution statistics, map cells, CSV and GeoJSON exports and report
bundles.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own column functions, so the same plan runs on a laptop or a cluster.

Layout:

* ``footfall.functions``  - ``Column -> Column`` helpers (time buckets, rounding, labels)
* ``footfall.sources``    - declared schemas, readers, ingest jobs and writers
* ``footfall.operators``  - selection, series, profile, statistics, geometry and data-quality operators
* ``footfall.plans``      - whole jobs over table folders and batches of saved report requests
* ``footfall.streaming``  - Structured Streaming versions of the feed loaders and running totals
"""

__version__ = "0.1.0"
