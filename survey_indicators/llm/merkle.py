"""A manifest of a dataset: one root digest, and for every row a proof that the root covers it.

The rows of a group, in order, are the leaves of a Merkle tree: every ``FAN`` consecutive nodes
become the digest of their digests, until one is left. The groups' roots, in order, are the
leaves of another such tree, whose root stands for the whole dataset.

A row's rank in its group, written to the base ``FAN``, says where it hangs. Rows are gathered in
blocks of ``FAN ** DIGITS`` ranks. Within a block the digits are grouped away one after another,
lowest first, and each grouping nests the structs of the one before, so a block ends as one row
that holds its whole tree. Block roots go through the same steps, and so on up to the root. On
the way down, a block's row takes the path above it and is exploded level by level; each child
carries its siblings' digests along, so leaves get their proofs without a join.

Defined cases: a null group is a group of its own and comes first; null order values come first;
rows that repeat an order value are ordered by digest, and equal ones have a leaf each; a group
of one row has its leaf as root; an empty table has no manifest rows. All columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_indicators.llm.common import stored

FAN = 3
#: A block holds ``FAN ** DIGITS`` leaves.
DIGITS = 5


def row_digest(*values: Column) -> Column:
    """SHA-256 of values; each is written with its length, so that no two rows read the same."""
    texts = (value.cast("string") for value in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``rank``, their place in their ``group``, and ``height``, the levels above them.

    Ranges of the order are numbered apart from each other, so that no group has to fit into a task.
    """
    order = ["group", *order, "tie"]
    placed = stored(nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
                    .drop("tie").withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ranked-nodes")
    parts = Window.partitionBy("group").orderBy("part")
    spans = placed.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    spans = spans.select("group", "part", (F.sum("n").over(parts) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(Window.partitionBy("group")).alias("size"))
    powers = F.array(*(F.lit(FAN ** i) for i in range(39)))
    return placed.join(spans, ["group", "part"]).select(
        *nodes.columns, (F.col("at") + F.col("shift")).alias("rank"), F.size(F.filter(powers, lambda p: p < F.col("size"))).alias("height"))


def _proved(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, rank, height, digest, row) with ``top``, their group's root, and ``steps``, the path to it."""
    digits = [f"digit_{i}" for i in range(1, DIGITS + 1)]
    tree = nodes.select("group", "height", F.expr(f"rank div {FAN ** DIGITS}").alias("block"),
                        *(F.expr(f"int(rank div {FAN ** i} % {FAN})").alias(digit) for i, digit in enumerate(digits)),
                        "digest", F.struct("rank", "row").alias("node")).repartition("group", "block")
    for level, digit in enumerate(digits, 1):
        children = F.array_sort(F.collect_list(F.struct(digit, "digest", "node")))
        tree = tree.groupBy("group", "height", "block", *digits[level:]).agg(children.alias("node"))
        # A tree that is complete already goes up as it is.
        joined = F.sha2(F.array_join(F.col("node.digest"), ""), 256)
        tree = tree.withColumn("digest", F.when(F.col("height") >= level, joined).otherwise(F.col("node.digest")[0]))
    tree = stored(tree, "tree-blocks")
    if tree.where(F.col("height") > DIGITS).isEmpty():
        tree = tree.select("group", "height", "node", F.col("digest").alias("top"), F.expr("array() :: array<struct<left string, right string>>").alias("steps"))
    else:
        above = _proved(tree.select("group", F.col("block").alias("rank"), F.greatest(F.col("height") - DIGITS, F.lit(0)).alias("height"),
                                    "digest", F.lit(None).cast("string").alias("row")))
        tree = tree.join(above.select("group", F.col("rank").alias("block"), "top", "steps"), ["group", "block"]).drop("block", "digest")
    for level in range(DIGITS, 0, -1):
        def siblings(test) -> Column:
            return F.array_join(F.filter(F.col("node.digest"), test), "")

        tree = tree.select("*", F.posexplode("node").alias("at", "child"))
        step = F.struct(siblings(lambda _, i: i < F.col("at")).alias("left"), siblings(lambda _, i: i > F.col("at")).alias("right"))
        tree = tree.select("group", "height", "top", F.col("child.digest").alias("digest"), F.col("child.node").alias("node"),
                           F.when(F.col("height") >= level, F.concat(F.array(step), "steps")).otherwise(F.col("steps")).alias("steps"))
    return tree.select("group", "node.rank", "digest", "node.row", "top", "steps")


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, the root of their group, ``root``, that of all, and ``steps``, the proof.

    ``leaf`` names the column with a row's digest. A step has the digests of the siblings to the
    left and right, each joined to one text.
    """
    # Names in order of bytes, with null before the empty name.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(key.alias("group"), F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    proved = _proved(_ranked(leaves, ["place", "digest"]))
    proved = stored(proved, "proofs")
    tops = proved.groupBy("group").agg(F.first("top").alias("digest"))
    tops = _proved(_ranked(tops.select(F.lit("").alias("group"), F.col("group").alias("place"), "digest", F.col("group").alias("row")), ["place"]))
    tops = tops.select(F.col("row").alias("group"), F.col("top").alias("root"), F.col("steps").alias("last"))
    return proved.join(tops, "group").select("row.*", F.col("top").alias("subroot"), "root", F.concat("steps", "last").alias("steps"))
