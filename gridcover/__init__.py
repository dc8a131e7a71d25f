"""Population coverage analytics on Spark.

The package measures how much of a population a wireless network covers.  It
loads a gridded population layer and administrative boundaries, assigns cells
to areas with a distributed spatial join, folds hotspot snapshots and uplink
observations into a current status per cell, plans which cells to survey next
and reports covered population per area, in batch or with Structured
Streaming.

Layout:

* ``sources``   readers with declared schemas, page and file scanners
* ``functions`` column expressions: hexagonal cell ids, WKT, geometry
* ``operators`` ``DataFrame -> DataFrame`` building blocks
* ``sinks``     table writers (replace, append, time partitioned)
* ``plans``     jobs that read a folder of tables and return results
* ``streaming`` Structured Streaming jobs over the landed feeds
"""

__all__ = ["session"]
