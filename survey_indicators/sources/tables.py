"""Reading the input tables with their declared schemas.

Parquet binds a given schema by column name, so a declared schema both fixes the types and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def landed_columns(spark: SparkSession, base_dir: str, name: str) -> dict:
    """Name and type of the columns that the table's own files hold."""
    return {f.name: f.dataType for f in spark.read.parquet(table_path(base_dir, name)).schema}


def require_columns(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str]) -> None:
    """Raise if the table's files lack any of ``columns``, which would read as NULL."""
    missing = [c for c in columns if c not in landed_columns(spark, base_dir, name)]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
