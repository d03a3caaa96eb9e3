"""Spark-native analytics over messy business, survey and telemetry tables.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   - reading the raw tables, typed staging loads with quarantine,
  and writing managed layers (replace or append).
* ``functions`` - column expressions: numeric and date parsing, text
  canonicalisation, code labelling, binning and probability functions.
* ``operators`` - reusable table operators: data-quality audits, consecutive
  ids, group fills, distribution summaries, statistical inference and
  classifier metrics.
* ``plans``     - the named jobs built from the operators: the star-schema
  warehouse, the bronze/silver/gold sales medallion, the survey study and
  the malware classifier comparison.
* ``streaming`` - incremental ingestion of landing files with Structured
  Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
