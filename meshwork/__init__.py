"""meshwork: graph, sparse-matrix and point-set analytics on Spark DataFrames.

Sub-packages:

* ``sources``   -- table scans, text-line parsers, text sinks, round snapshots, catalog tables.
* ``functions`` -- Column expressions shared by operators (strict number parsing, distances).
* ``operators`` -- DataFrame-to-DataFrame building blocks (degrees, sparse products, k-means,
  seeded graph partitioning, components, PageRank, sketches).
* ``plans``     -- complete jobs: queries over the stored tables and entry points over files.
* ``streaming`` -- Structured Streaming versions of the edge, point and matrix jobs.
"""

__version__ = "0.1.0"
