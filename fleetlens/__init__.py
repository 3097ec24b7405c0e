"""fleetlens: Spark analytics over electric-vehicle registration data.

Subpackages: ``sources`` (table reads, CSV delivery parsing, Parquet sinks), ``functions``
(column expressions), ``operators`` (generic DataFrame operators), ``plans`` (the analyses,
reports, quality checks and jobs) and ``streaming`` (continuous ingestion and merging).
"""
