"""Dense positions and surrogate ids over a global order, without a single-partition window.

The rows are range-partitioned and sorted on the order, and each row takes its index within
its partition. The result is checkpointed to the shared checkpoint folder so that both the
per-partition counts and the final rows come from the same materialised partitions (and a
lost executor cannot reshuffle them). The counts - one per partition - give each partition
its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low bits


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   start: int = 1) -> DataFrame:
    """Add a dense 1-based (or ``start``-based) position following ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Rows equal in every sort key would all fall in one range; an id taken from the input
    # position breaks such ties, so repeated rows spread over ranges and stay consecutive.
    order = [*order, F.col("_tie").asc()]
    ordered = (df.withColumn("_tie", F.monotonically_increasing_id())
               .repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS)))
    ordered = ordered.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["n"]) for r in
                    ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(running)]
        running += n
    offset = (F.element_at(F.create_map(*offsets), F.col("_pid")) if offsets
              else F.lit(start).cast("bigint"))
    return (ordered.withColumn(name, (offset + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_tie"))
