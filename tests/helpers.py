"""Comparison of a Spark result with a DuckDB result as multisets of normalised rows."""

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return str(int(v))
        return f"{v:.6f}"
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").isoformat() if v.tzinfo else v.tz_localize("UTC").isoformat()
    if hasattr(v, "tolist") and getattr(v, "ndim", 0):
        return str([_cell(x) for x in v])
    if hasattr(v, "is_integer") and not isinstance(v, bool):
        return str(int(v)) if v == int(v) else f"{float(v):.6f}"
    return str(v)


def rows(df: pd.DataFrame) -> list:
    df = df.astype(object).where(pd.notna(df), None)
    return sorted((tuple(_cell(x) for x in r) for r in df.itertuples(index=False)),
                  key=lambda r: tuple("" if x is None else x for x in r))


def same_rows(spark_df, duck_df) -> tuple[bool, str]:
    s = spark_df.toPandas()
    if list(s.columns) != list(duck_df.columns):
        return False, f"columns {list(s.columns)} != {list(duck_df.columns)}"
    a, b = rows(s), rows(duck_df)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:3]
    only_b = [r for r in b if r not in a][:3]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}"
