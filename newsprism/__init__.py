"""Spark-native news-trend analytics.

The package turns news-API responses, RSS documents and ingest-topic records into one
article table and answers trend questions over it: trending headline words, each
outlet's share of coverage, volume by hour, the latest articles, ingest health and
duplicate leakage. Every job is a plain ``DataFrame -> DataFrame`` function so the same
logic runs as a batch job over the landing history and as a Structured Streaming query
over arriving data.

Sub-packages:

* ``functions`` - column expressions (time parsing, headline words, keyword classifiers).
* ``sources``   - scans and sinks: landed responses, RSS documents, topic records, landing
  zone, snapshots.
* ``operators`` - batch analyses over the article table.
* ``plans``     - multi-step jobs with side effects: ingest, reports, compaction, merges.
* ``streaming`` - the streaming forms of dedup, landing, snapshots and live aggregates.
* ``jobs``      - one ``(spark, base_dir)`` entry point per job, reading the named tables.
"""

__version__ = "0.1.0"
