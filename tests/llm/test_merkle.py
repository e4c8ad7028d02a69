"""Manifests against a plain tree in Python."""

import hashlib
import random

from pyspark.sql import functions as F

from survey_indicators.llm import merkle

ROWS = "doc_id long, source string, text string, steps string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        found.append(nodes)
    return found


def siblings(tree, at):
    found = []
    for nodes in tree[:-1]:
        first = at // 3 * 3
        found += [n for i, n in enumerate(nodes[first:first + 3], first) if i != at]
        at //= 3
    return found


def expected(rows):
    leaf = {row: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])) for row in rows}
    sources = {row[1] for row in rows}
    groups = {s: sorted((r[0] is not None, r[0] or 0, leaf[r]) for r in rows if r[1] == s) for s in sources}
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([x[2] for x in groups[s]]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    return sorted((x[2], trees[s][-1][0], top[-1][0], digest("".join(siblings(trees[s], i) + siblings(top, j))))
                  for j, s in enumerate(order) for i, x in enumerate(groups[s]))


def manifest(df):
    leaves = df.withColumn("leaf", merkle.row_digest(*(F.col(c) for c in ("doc_id", "source", "text"))))
    return merkle.with_proofs(leaves, "leaf", "source", "doc_id")


def found(proved):
    return sorted(map(tuple, proved.select("leaf", "subroot", "root", merkle.proof_digest(F.col("steps"))).collect()))


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(3)
    # Sizes around powers of three, more than a block, and odd rows: nulls, an empty name, repeats.
    rows = [(rng.randrange(10**9), name, f"text {i}", None) for name, n in (("a", 1), ("é", 3), ("b", 4), ("", 9), ("hot", 800), (None, 28)) for i in range(n)]
    rows += [(None, "b", None, None), (None, None, "x", None), (5, "b", "y", None), (5, "b", "z", None), (5, "b", "z", None)]
    df = spark.createDataFrame(rows, ROWS).repartition(5)
    proved = manifest(df.drop("steps"))
    assert found(proved) == expected(rows)
    good = proved.where(merkle.folded(F.col("leaf"), F.col("steps")) == F.col("root")).count()
    assert good == len(rows)
    bad = proved.where(merkle.folded(F.sha2("leaf", 256), F.col("steps")) == F.col("root")).count()
    assert bad == 0


def test_one_row_is_its_own_root_and_no_row_has_none(spark):
    one = spark.createDataFrame([(1, None, None, None)], ROWS).drop("steps")
    row = manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.steps == []
    assert manifest(one.limit(0)).count() == 0
