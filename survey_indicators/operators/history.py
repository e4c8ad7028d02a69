"""Histories: the stored rows that each load of a source removed and wrote, and the values of each figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import clean_pct, count_if, is_unexplained, out_of_range
from .metrics import KEY

DAY = 86_400


def nightly_loads(facts: DataFrame, with_metadata: DataFrame) -> DataFrame:
    """What loading every source at each midnight (UTC) after a day with new rows would have done.

    A load's batch is all that landed before it. It completes if the batch passes the load gate and
    the source is in ``with_metadata`` (source_code), and then replaces the source's stored rows.

    No batch is built: per key, running sums over the nights tell when it first repeats, and per
    source they give each batch's size and whether anything in it fails the gate.
    """
    night = F.timestamp_seconds((F.floor(F.unix_seconds("landed_at") / DAY) + 1) * DAY)
    bad = is_unexplained(F.col("value_pct"), F.col("extraction_note")) | out_of_range("value_pct")
    landed = facts.where(F.col("landed_at").isNotNull()).groupBy(*KEY, night.alias("load_time")).agg(
        F.count(F.lit(1)).alias("n"), count_if(bad).alias("n_bad"))
    so_far = F.sum("n").over(Window.partitionBy(*KEY).orderBy("load_time"))
    keys = landed.withColumn("n_bad", F.col("n_bad") + (so_far > 1).cast("int"))
    nights = keys.groupBy("source_code", "load_time").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
    by_night = Window.partitionBy("source_code").orderBy("load_time")
    loads = (nights.withColumns({"written_rows": F.sum("n").over(by_night), "failed": F.sum("n_bad").over(by_night)})
             .where("failed = 0").join(with_metadata.select("source_code").distinct(), "source_code", "left_semi"))
    return loads.select("source_code", "load_time", F.lag("written_rows", 1, 0).over(by_night).cast("bigint").alias("removed_rows"),
                        F.col("written_rows").cast("bigint"))


def value_history(facts: DataFrame) -> DataFrame:
    """One row per time span in which a figure kept its value, from its landing to the next other value.

    Rows that landed at the same time are folded before the windows, which hold one row per landing of
    a figure. Rows without a landing time are left out.
    """
    landings = facts.where("landed_at is not null").groupBy(*KEY, F.col("landed_at").alias("valid_from")).agg(
        F.max(clean_pct("value_pct")).alias("value_pct"))
    by_time = Window.partitionBy(*KEY).orderBy("valid_from")
    before = F.lag(F.struct("value_pct")).over(by_time)
    changes = landings.withColumn("before", before).where("before is null or not (before.value_pct <=> value_pct)")
    return changes.select(*KEY, "value_pct", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))
