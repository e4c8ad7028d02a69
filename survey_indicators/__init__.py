"""Spark library that turns survey-report words into checked, loaded indicator tables.

Sub-packages:

* ``sources``   - reading and writing tables: Parquet inputs, CSV, JDBC, a per-source
  partitioned store, and landed JSON API pages.
* ``functions`` - Column expressions shared by the operators (text normalisation,
  percentage cleaning, missing-value states, JSON value types).
* ``operators`` - DataFrame -> DataFrame building blocks (layout, extraction, metrics,
  data-quality checks, loading steps, API profiling).
* ``plans``     - whole jobs that read the input tables and compose the operators.
* ``streaming`` - Structured Streaming versions of the gate, the landing audit and the
  latest-row upsert.
"""

__all__ = ["config", "session"]
