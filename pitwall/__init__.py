"""pitwall: lap-timing analytics for motor racing on Apache Spark.

The library works on eight stored tables (track, nationality, manufacturer,
team, driver, engine, car, lap) and four inputs (lap_feed, driver_request,
lap_ruling, engine_change).  Every job is a DataFrame plan: Catalyst pushes
filters and projections into the Parquet scans, joins and aggregations shuffle
on their keys, and ordered work over a hot driver or track is split into
time or value buckets so no single task holds a whole group.

Packages:

* ``pitwall.sources``   typed scans, table profiles and result sinks
* ``pitwall.functions`` column expressions: clocks, name keys, lap validity
* ``pitwall.operators`` the analytics, checks, ingest and maintenance jobs
* ``pitwall.streaming`` Structured Streaming ingest and running aggregates
* ``pitwall.plans``     ready-made jobs that take a tables folder
"""

__version__ = "0.1.0"
