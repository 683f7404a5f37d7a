"""tidemark: turn full daily table backups into incremental deltas with Spark.

Given dated backups of a table (text lines or typed rows), tidemark finds the records of a
later backup that are absent from an earlier one, keeps reusable fingerprint indexes, and
publishes each delta with the table's header and a counted completion marker, for one
table, many tables, a run of days or a stream of arriving files.

Subpackages:

* :mod:`tidemark.sources`   - backups as DataFrames (Parquet tables or text directories)
* :mod:`tidemark.functions` - column expressions: dates, fingerprints, caret packing
* :mod:`tidemark.operators` - DataFrame-to-DataFrame operators, no I/O
* :mod:`tidemark.plans`     - runnable jobs: read a source, run operators, write outputs
* :mod:`tidemark.streaming` - Structured Streaming jobs over arriving lines and listings
"""

__version__ = "0.1.0"
