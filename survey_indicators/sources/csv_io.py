"""Headed CSV in and out, with double-quote quoting so text survives commas, quotes and line
breaks. Reading binds columns by header name and then casts, because a schema given to the
CSV reader binds by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import clean_pct
from .store import path_exists

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Spark's CSV writer trims leading and trailing spaces unless told not to; notes such as
# " not in report" must survive unchanged.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder at ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder or file into ``schema``, binding columns by header name.

    An empty field reads as NULL, and NaN in a floating-point column becomes NULL. A missing
    path stops the job.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no CSV input at {path}")
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None)
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.to_timestamp(c, TIMESTAMP_FORMAT).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(clean_pct(c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
