"""crossline: a Spark-native moving-average crossover screener.

The library turns raw market tables (daily price bars, company-information
snapshots, index member lists and a subscriber list) into screened ticker
lists, golden and drop cross signals, a dated per-company report and a
notification outbox.  Every step is a DataFrame transformation built from
Spark's own windows, joins and aggregates, so the same code runs on a laptop
and on a large cluster.

Package layout:

* ``sources``   -- table readers with declared schemas and CSV file readers.
* ``sinks``     -- writers for ticker lists, signal files, dated reports.
* ``functions`` -- column expressions (text rendering, JSON fields, money).
* ``operators`` -- DataFrame-to-DataFrame building blocks of the screener.
* ``plans``     -- end-to-end runs: the daily run, backfills, incremental scans.
* ``streaming`` -- Structured Streaming jobs over the bar and company feeds.
* ``jobs``      -- one function per named job taking ``(spark, tables_dir)``.
"""

from crossline.params import ScanParams, GOLDEN, DROP

__all__ = ["ScanParams", "GOLDEN", "DROP"]
