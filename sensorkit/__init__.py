"""sensorkit: keyed sensor and text analytics on Spark, in batch and as Structured Streaming jobs.

The package is organised by layer:

- ``functions``: column expressions (Java-compatible splitting, number text, CSV line validation).
- ``sources``: readers for readings tables, landed CSV/text folders, message topics, generators.
- ``operators``: ``DataFrame -> DataFrame`` operators (routing, rolling aggregates, windows,
  late data, alerts, timers, changelogs, word counts, partitioning, user functions).
- ``plans``: the skew-safe prefix scan the ordered operators share, and the named jobs that
  read tables from a folder and return results.
- ``streaming``: checkpointed stream jobs and stateful processors.
- ``sinks``: CSV, key-value hash, search index, JDBC upsert, topic and console writers.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks", "session", "schema"]
