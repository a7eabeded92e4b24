"""follownet: Spark-native analytics for large directed follower graphs.

Edges are plain DataFrames with ``src`` and ``dst`` long columns (plus an
optional ``edge_id``).  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst can push filters
into the scan, prune columns and pick join strategies; the iterative
algorithms (PageRank, k-means, breadth-first search) persist each finished
round to the session's checkpoint folder so that a lost executor or a
stopped run never forces a restart from scratch.

Subpackages:

* ``sources``   - typed readers for the edge export, node list, raw text lines
  and event stream, plus text writers.
* ``functions`` - column expressions shared by the operators (strict integer
  parsing, reproducible hashing for sampling).
* ``operators`` - the graph operators: degrees, neighbourhoods, sampling,
  triangles, paths and distances, PageRank, k-means, event merges and
  approximate summaries.
* ``plans``     - whole jobs over stored tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs for edge ingest, live degree
  counts and follow-state maintenance.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
