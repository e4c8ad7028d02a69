"""Readers and writers: Parquet inputs, CSV, JDBC, the partitioned store and API pages."""
