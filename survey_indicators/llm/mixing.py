"""Draws documents so that overlapping sources meet target amounts of words.

A document may belong to several sources. ``route`` sums the documents by membership pattern
and solves a min-cost flow on that small table: a pattern offers its words once for free, a
second time at a cost, a third time at a higher one, and sends them to the sources it belongs
to until their targets are met. ``draw`` turns each pattern's flow into copies per document:
all documents equally often, and once more those first in a seeded order.

What the driver holds has a row per membership pattern and per source, never per document.

Defined cases: a null text has no words and is never needed; a null source is a source of its
own; rows that repeat or lack a ``doc_id`` are drawn one by one; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from survey_indicators.llm.common import WORD, read_table, stored

MOST_COPIES = 3
SEED = 17
#: Last bits of a place in the seeded order that tell copies apart.
COPY_BITS = 12
#: Leading bits of the seeded order whose sums locate where a pattern's draw ends.
BUCKET_BITS = 12
#: Single documents that fill what is left where the draw ends.
TOP_UPS = 4


def fair_targets(sizes: dict, weights: dict, most: float = MOST_COPIES) -> dict:
    """Share the sum of ``sizes`` by weight; none gets over ``most`` times its size."""
    targets, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(patterns: dict[tuple, int], targets: dict, most: int = MOST_COPIES) -> dict[tuple, float]:
    """Words to take from each membership pattern, repeats counted, at the least cost.

    A further copy costs more than the one before, whichever pattern it comes from, so the
    cheapest augmenting path always starts at a pattern with a free copy of the lowest order.
    """
    flow = {(p, s): 0.0 for p in patterns for s in p if s in targets}
    arcs: dict = {}
    for p, s in flow:
        arcs.setdefault(("from", p), []).append(("to", s))
        arcs.setdefault(("to", s), []).append(("from", p))
    taken, unmet = dict.fromkeys(patterns, 0.0), dict(targets)
    for copies in range(1, most + 1):
        for pattern, words in patterns.items():
            while (free := copies * words - taken[pattern]) > 1e-6:
                came, queue, end = {("from", pattern): None}, deque([("from", pattern)]), None
                while queue and end is None:
                    node = queue.popleft()
                    for other in arcs.get(node, ()):
                        if other in came or node[0] == "to" and flow[other[1], node[1]] <= 1e-6:
                            continue
                        came[other] = node
                        if other[0] == "to" and unmet[other[1]] > 1e-6:
                            end = other
                            break
                        queue.append(other)
                if end is None:
                    break
                steps, node = [], end
                while came[node] is not None:
                    steps.append((came[node], node))
                    node = came[node]
                amount = min([free, unmet[end[1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "to")])
                for a, b in steps:
                    if a[0] == "from":
                        flow[a[1], b[1]] += amount
                    else:
                        flow[b[1], a[1]] -= amount
                taken[pattern] += amount
                unmet[end[1]] -= amount
    return taken


def seeded_place() -> Column:
    """A document's place in the seeded order, from its ``doc_id`` and ``text``.

    Only rows that repeat both take the last bits from where they stand in the table, so that they
    can be drawn apart.
    """
    copies = F.lit((1 << COPY_BITS) - 1)
    own = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("text")), 1)
    return own.bitwiseOR(copies).bitwiseXOR(copies).bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(copies))


def _pattern() -> Column:
    return F.to_json("sources")


def draw(sized: DataFrame, targets: dict, most: int = MOST_COPIES) -> DataFrame:
    """How often to take each document: a table (pattern, copies, cut, extra) for ``with_copies``.

    ``sized`` has place (``seeded_place``), size and sources (an array). Of a pattern, every document is taken
    ``copies`` times, once more if its place in the seeded order is at most ``cut``, and once
    more if it is among ``extra``.
    """
    spark = sized.sparkSession
    sized = sized.select("size", "sources", _pattern().alias("pattern"), "place")
    found = sized.groupBy("pattern", "sources").agg(F.sum("size").alias("words")).where("words > 0").collect()
    # A source named twice counts once.
    capacity = {r["pattern"]: r["words"] for r in found}
    members = {r["pattern"]: tuple(dict.fromkeys(r["sources"] or ())) for r in found}
    merged: dict[tuple, int] = {}
    for pattern, words in capacity.items():
        merged[members[pattern]] = merged.get(members[pattern], 0) + words
    taken = route(merged, targets, most)
    plan = []
    for pattern, words in capacity.items():
        wanted = taken[members[pattern]] * words / merged[members[pattern]]
        copies = min(most, int(wanted / words + 1e-9))
        plan.append((pattern, copies, max(0.0, wanted - copies * words) if copies < most else 0.0))
    columns = "pattern string, copies int, rest double"
    rest = F.broadcast(spark.createDataFrame(plan, columns))

    # Where the draw ends: first the bucket, from sums by bucket, then the place within it.
    buckets = sized.withColumn("bucket", F.shiftright("place", 63 - BUCKET_BITS))
    by_bucket = Window.partitionBy("pattern").orderBy("bucket")
    ends = (buckets.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(by_bucket) - F.col("words"))
            .join(rest, "pattern").where("before <= rest and rest < before + words")
            .select("pattern", "bucket", F.col("before"), "rest"))
    by_place = Window.partitionBy("pattern").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (buckets.join(F.broadcast(ends), ["pattern", "bucket"])
            .withColumn("upto", F.col("before") + F.sum("size").over(by_place))
            .groupBy("pattern", "bucket").agg(
                F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("place", "upto"))).alias("last"),
                F.first("before").alias("before"))
            .select("pattern", F.coalesce("last.place", F.shiftleft("bucket", 63 - BUCKET_BITS) - 1).alias("cut"),
                    F.coalesce("last.upto", "before").alias("sum")).collect())
    cut = {r["pattern"]: (r["cut"], r["sum"]) for r in cuts}
    drawn = [[p, n, cut.get(p, (-1, 0))[0], [], r - cut.get(p, (-1, 0))[1]] for p, n, r in plan]
    columns = "pattern string, copies int, cut long, extra array<long>, open double"
    best = None
    for left in reversed(range(TOP_UPS)):
        # Where no unused document fits, none will; the last two rounds also take others.
        if best == {} and left > 1:
            continue
        # The largest document that still fits; at last the one whose size comes nearest.
        near = F.abs(F.col("size") - F.col("open"))
        fits = near < F.col("open") if not left else (F.col("size") <= F.col("open")) & (F.col("size") > 0)
        # Near the end, a document that is drawn already may serve once more.
        free = (F.col("place") > F.col("cut")) | (F.lit(left < 2) & (F.col("copies") + 2 <= most))
        best = {r["pattern"]: r["best"] for r in
                sized.join(F.broadcast(spark.createDataFrame(drawn, columns)), "pattern")
                .where(free & ~F.array_contains("extra", F.col("place")) & fits)
                .groupBy("pattern").agg(F.min(F.struct(near.alias("miss"), "place", "size")).alias("best")).collect()}
        for row in drawn:
            if row[0] in best:
                row[3].append(best[row[0]]["place"])
                row[4] -= best[row[0]]["size"]
    return spark.createDataFrame(drawn, columns)


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` (place, sources, ...) with a column ``copies``."""
    keyed = documents.withColumn("_pattern", _pattern())
    plan = plan.select(F.struct("copies", "cut", "extra").alias("_plan"), F.col("pattern").alias("_pattern"))
    more = (F.col("place") <= F.col("_plan.cut")).cast("int") + F.array_contains("_plan.extra", F.col("place")).cast("int")
    return (keyed.join(F.broadcast(plan), "_pattern", "left")
            .withColumn("copies", F.coalesce(F.col("_plan.copies") + more, F.lit(0)))
            .drop("_pattern", "_plan"))


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> dict:
    """Size and target of each source; the sources weigh 1, 2, 3 in turn, by name, null last."""
    rows = sized.select(F.explode(F.array_distinct("sources")).alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size"))
    sizes = dict(sorted(((r["source"], r["size"]) for r in rows.collect()), key=lambda x: (x[0] is None, x[0] or "")))
    targets = fair_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(sizes)})
    return {s: (sizes[s], targets[s]) for s in sizes}


def sized_documents(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", seeded_place().alias("place"), n_words().alias("size"), F.array("source").alias("sources")), "sizes")


def mixed(documents: DataFrame) -> DataFrame:
    """``documents``, each as often as the mix takes it, with all their columns."""
    sized = sized_documents(documents)
    plan = draw(sized, {s: target for s, (_, target) in source_targets(sized).items()})
    rows = with_copies(documents.select(seeded_place().alias("place"), F.array("source").alias("sources"), F.struct("*").alias("row")), plan)
    return rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of each of the ``documents``, beside its source's size and target."""
    sized = sized_documents(read_table(spark, base_dir, "documents"))
    sources = source_targets(sized)
    plan = draw(sized, {s: target for s, (_, target) in sources.items()})
    goals = F.broadcast(spark.createDataFrame([(s, *v) for s, v in sources.items()],
                                              "source string, source_size long, target double"))
    mixed = with_copies(sized, plan).withColumn("_source", F.col("sources")[0])
    return (mixed.join(goals, F.col("_source").eqNullSafe(goals["source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
