"""What a harvest of a paginated API got: gaps between pages, and candidates with all their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.api import PAGE_KEY, current_pages, field, integer_field, json_text, record_counts
from .profile import declared_totals, records_of

# Positions of a collection that one task puts in order.
SPAN = 1_000_000


def requested_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """The current ``pages`` (with n_records) beside the requests that they answer, repeats dropped."""
    asked = requests.select(*PAGE_KEY, F.col("answered_at").alias("fetched_at"), "page_offset", "page_limit").distinct()
    return pages.join(asked, [*PAGE_KEY, "fetched_at"])


def short_pages(answered: DataFrame) -> DataFrame:
    """Pages that hold fewer records than their request asked for."""
    return answered.where("n_records < page_limit").select(*PAGE_KEY, "fetched_at", "page_offset", "page_limit", "n_records")


def uncovered_ranges(covered: DataFrame, ends: DataFrame) -> DataFrame:
    """The runs of positions from 0 up to each collection's end that no range covers.

    ``covered`` has collection, first and last (both inclusive, in any order, overlaps allowed);
    ``ends`` has collection and end, the number of positions, or NULL for the last covered one.

    In order of their starts, a gap lies before each range that starts beyond all ends so far. Spans of
    ``SPAN`` positions are put in order apart from each other, each from the furthest end of the spans
    before it, so a collection of any size is shared out.
    """
    ranges = covered.withColumn("span", F.floor(F.col("first") / SPAN))
    before = Window.partitionBy("collection").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = ranges.groupBy("collection", "span").agg(F.max("last").alias("reached"))
    spans = spans.select("collection", "span", F.max("reached").over(before).alias("start_from"))
    reached = (Window.partitionBy("collection", "span").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    far = F.greatest(F.max("last").over(reached), F.col("start_from"), F.lit(-1))
    gaps = ranges.join(spans, ["collection", "span"]).select("collection", (far + 1).alias("first_position"), (F.col("first") - 1).alias("last_position"))

    last = covered.groupBy("collection").agg(F.max("last").alias("last"))
    whole = ends.join(last, "collection", "left").select("collection", F.coalesce("end", F.col("last") + 1).alias("end"), "last")
    tails = whole.select("collection", (F.greatest("last", F.lit(-1)) + 1).alias("first_position"), (F.col("end") - 1).alias("last_position"))
    found = gaps.unionByName(tails).join(whole.select("collection", "end"), "collection")
    found = found.withColumn("last_position", F.least("last_position", F.col("end") - 1)).where("first_position <= last_position")
    return found.select("collection", "first_position", "last_position", (F.col("last_position") - F.col("first_position") + 1).alias("n_missing"))


def harvest_gaps(requests: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The gaps of each collection, and the pages that hold fewer records than asked for."""
    pages = current_pages(responses)
    answered = requested_pages(requests, record_counts(pages))
    covered = answered.where("n_records > 0").select(
        "collection", F.col("page_offset").alias("first"), (F.col("page_offset") + F.col("n_records") - 1).alias("last"))
    names = responses.select("collection").distinct()
    ends = names.join(declared_totals(pages), "collection", "left").withColumnRenamed("declared_total", "end")
    return uncovered_ranges(covered, ends), short_pages(answered)


CANDIDATES = "candidates"
# Collections whose records name a candidate, with the column that counts them.
OF_CANDIDATES = {"pipeline": "n_pipeline", "placements": "n_placements", "candidate-notes": "n_notes"}


def latest_records(records: DataFrame) -> DataFrame:
    """One record per collection and id, the last by fetch, page and place; those without id all stay.

    ``records`` has collection, page, fetched_at, item_index, id and any other columns.
    """
    # A record without id is told apart by its place.
    place = F.when(F.col("id").isNull(), F.struct("page", "item_index"))
    order = F.struct("fetched_at", "page", "item_index", F.struct("*").alias("row"))
    return records.groupBy("collection", "id", place.alias("place")).agg(F.max(order)["row"].alias("row")).select("row.*")


def candidate_records(responses: DataFrame) -> DataFrame:
    """The latest records of candidates and of what belongs to them, with the fields that count.

    ``candidate_id`` is a candidate's own id, and for other records the candidate that they name.
    """
    records = records_of(responses).where(F.col("collection").isin(CANDIDATES, *OF_CANDIDATES))
    stage = F.when(F.to_json(field("stage")).startswith('"'), json_text(field("stage")))
    return latest_records(records.select(
        *PAGE_KEY, "fetched_at", "item_index", integer_field("id").alias("id"), integer_field("candidateId").alias("named"),
        json_text(field("status")).alias("status"), json_text(field("source")).alias("source"), stage.alias("stage"),
        F.to_json("record").alias("record"))).withColumn(
            "candidate_id", F.when(F.col("collection") == CANDIDATES, F.col("id")).otherwise(F.col("named"))).drop("named")


def candidate_overview(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per landed candidate over all its records, and the records whose candidate never landed.

    The record types meet in one aggregate by candidate instead of a join for each of them.
    """
    def of(collection: str) -> Column:
        return F.col("collection") == collection

    per = records.where("candidate_id is not null").groupBy("candidate_id").agg(
        F.max(F.when(of(CANDIDATES), F.struct("status", "source"))).alias("own"),
        *(F.count(F.when(of(c), F.lit(1))).alias(n) for c, n in OF_CANDIDATES.items()),
        F.array_sort(F.collect_set(F.when(of("pipeline"), F.col("stage")))).alias("stages"))
    landed = per.where("own is not null")
    overview = landed.select("candidate_id", "own.status", "own.source", "n_pipeline", "stages", "n_placements", "n_notes")
    others = records.where(~of(CANDIDATES))
    return overview, others.join(landed.select("candidate_id"), "candidate_id", "left_anti").select(
        *PAGE_KEY, "item_index", "id", "candidate_id", "record")
