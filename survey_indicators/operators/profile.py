"""Profiles of landed API records: totals, value distributions, fill rates, field types,
cardinalities and landing audits.

Everything starts from ``current_pages`` and ``page_records``; aggregates are partial, so a
collection holding most records (candidates) is folded map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import count_if
from ..session import checkpoint_root
from ..sources.api import (PAGE_KEY, accept_repeated_keys, current_pages, field, integer_field, json_text, json_type,
                           page_records, parses, record_counts, record_fields)

# The profiled value fields, as (collection, field).
DISTRIBUTION_FIELDS = (("candidates", "status"), ("candidates", "source"), ("pipeline", "stage"))

# Fill tests per (collection, field): the test and the record keys it reads.
FILL_SPECS = (
    ("candidates", "openToWork", "strict_true", ("openToWork",)),
    ("candidates", "location", "not_null", ("location",)),
    ("candidates", "company", "not_null", ("company",)),
    ("candidates", "skills", "non_empty_list", ("skills",)),
    ("candidates", "scrapedOn", "not_null", ("scrapedOn",)),
    ("candidates", "branche", "not_null", ("branche",)),
    ("candidates", "industry", "not_null", ("industry",)),
    ("pipeline", "rejection_reason", "any_truthy", ("rejectionReason", "rejection_reason")),
)

# Name fields of a client record, in order of preference.
CLIENT_NAME_FIELDS = ("name", "companyName", "clientName")


def records_of(responses: DataFrame) -> DataFrame:
    return page_records(current_pages(responses))


def unnest_records(responses: DataFrame) -> DataFrame:
    """One row per record of the current pages; ``record`` is its JSON text."""
    return records_of(responses).select(*PAGE_KEY, F.col("item_index").cast("int"), "fetched_at",
                                        integer_field("id").alias("id"), F.to_json("record").alias("record"))


def declared_totals(pages: DataFrame) -> DataFrame:
    """Per collection, the integer ``total`` of the first current page that declares one."""
    parsed = accept_repeated_keys(pages).select(*PAGE_KEY, F.try_parse_json("body").alias("value"))
    return (parsed.select(*PAGE_KEY, integer_field("total", "value").alias("total"))
            .filter(F.col("total").isNotNull())
            .groupBy("collection").agg(F.min_by("total", "page").alias("declared_total")))


def collection_totals(responses: DataFrame) -> DataFrame:
    """The ``total`` each collection declares on its first current page that has one."""
    totals = declared_totals(current_pages(responses))
    names = responses.select("collection").distinct()
    return (names.join(totals, "collection", "left")
            .select("collection", F.col("declared_total").cast("bigint"),
                    F.col("declared_total").isNotNull().alias("available")))


def _fill_test(test: str, keys: Sequence[str]) -> Column:
    """Whether a record passes a fill test; ``F.to_json`` tells a value from its text form."""
    values = [field(k) for k in keys]
    if test == "strict_true":
        passed = F.to_json(values[0]) == "true"
    elif test == "not_null":
        passed = values[0].isNotNull() & ~F.is_variant_null(values[0])
    elif test == "non_empty_list":
        passed = F.size(F.try_variant_get(values[0], "$", "array<variant>")) > 0
    elif test == "any_truthy":
        empty = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
        passed = F.lit(False)
        for value in values:
            passed = passed | F.coalesce(~F.to_json(value).isin(*empty), F.lit(False))
    else:
        raise ValueError(f"unknown fill test {test!r}")
    return F.coalesce(passed, F.lit(False))


def _finding(section: str, name: Column | str, item: Column, example: Column | None = None) -> Column:
    return F.struct(F.lit(section).alias("section"), (F.lit(name) if isinstance(name, str) else name).cast("string").alias("field"),
                    item.cast("string").alias("item"), (F.lit(None) if example is None else example).cast("string").alias("example"))


def record_counts_by(records: DataFrame, distributions: Sequence[tuple[str, str]] = (), fills=(),
                     types: bool = False) -> DataFrame:
    """Everything that is counted over records, as (section, collection, field, item, n, example).

    Each record gives a finding per value to count, passed fill test and field, and one for
    itself, and one aggregate counts them all. So a body is parsed once, whatever is asked.
    """
    collection = F.col("collection")
    found = [_finding("records", F.lit(None), F.lit(None))]
    found += [F.when(collection == c, _finding("value_distribution", f, json_text(field(f)))) for c, f in distributions]
    found += [F.when((collection == c) & _fill_test(test, keys), _finding("fill_rate", f, F.lit(test))) for c, f, test, keys in fills]
    every = F.array_compact(F.array(*found))
    if types:
        fields = F.map_entries(F.try_variant_get("record", "$", "map<string,variant>"))
        each = F.transform(fields, lambda e: _finding(
            "field_type", e["key"], json_type(e["value"]), F.substring(F.coalesce(json_text(e["value"]), F.lit("null")), 1, 80)))
        every = F.concat(every, F.coalesce(each, F.array()))
    else:
        records = records.filter(collection.isin(sorted({c for c, *_ in (*distributions, *fills)})))
    return (records.select("collection", F.inline(every)).groupBy("section", "collection", "field", "item")
            .agg(F.count(F.lit(1)).alias("n"), F.min("example").alias("example")))


def _with_records(counts: DataFrame) -> DataFrame:
    """``counts`` with ``records``, the number of records of the collection."""
    total = F.max(F.when(F.col("section") == "records", F.col("n")))
    return counts.withColumn("records", total.over(Window.partitionBy("collection")))


def value_distribution(responses: DataFrame,
                       fields: Sequence[tuple[str, str]] = DISTRIBUTION_FIELDS) -> DataFrame:
    """Count and share of each value of the profiled fields; JSON null or absent is NULL."""
    return value_distribution_of(record_counts_by(records_of(responses), distributions=fields))


def value_distribution_of(counts: DataFrame) -> DataFrame:
    return (_with_records(counts).filter(F.col("section") == "value_distribution")
            .select("collection", "field", F.col("item").alias("value"), F.col("n").cast("bigint"),
                    (F.lit(100.0) * F.col("n") / F.col("records")).alias("pct")))


def fill_rates(responses: DataFrame, specs=FILL_SPECS) -> DataFrame:
    """Per profiled field: records passing the field's own fill test, of all records."""
    return fill_rates_of(record_counts_by(records_of(responses), fills=specs), specs)


def fill_rates_of(counts: DataFrame, specs=FILL_SPECS) -> DataFrame:
    """A row per test, also when no record passes it or the collection has none."""
    tests = counts.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("collection"), F.lit(f).alias("field"), F.lit(t).alias("test")) for c, f, t, _ in specs])))
    section = F.col("section")
    per = counts.filter(section.isin("fill_rate", "records")).groupBy("collection").agg(
        F.max(F.when(section == "records", F.col("n"))).alias("records"),
        F.collect_list(F.when(section == "fill_rate", F.struct("field", F.col("item").alias("test"), "n"))).alias("passed"))
    own = F.filter("passed", lambda p: (p["field"] == F.col("field")) & (p["test"] == F.col("test")))
    out = tests.join(per, "collection", "left").select(
        "collection", "field", "test", F.coalesce(F.try_element_at(own, F.lit(1))["n"], F.lit(0)).cast("bigint").alias("filled"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))
    return out.withColumn("pct", F.when(F.col("records") > 0,
                                        F.lit(100.0) * F.col("filled") / F.col("records")))


def field_profile(responses: DataFrame, first_only: bool = False) -> DataFrame:
    """Per collection, top-level field and JSON type: records, and an example of at most 80
    characters. With ``first_only`` only each collection's first record is profiled, as a
    quick look at a new collection."""
    recs = records_of(responses)
    return field_profile_of(record_counts_by(first_records(recs, 1) if first_only else recs, types=True))


def field_profile_of(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("section") == "field_type").select(
        "collection", "field", F.col("item").alias("json_type"), F.col("n").cast("bigint").alias("n_records"), "example")


def collection_type_drift(responses: DataFrame) -> DataFrame:
    """Fields whose non-null JSON type varies within a collection."""
    per = field_profile(responses).filter(F.col("json_type") != "null").groupBy("collection", "field").agg(
        F.array_sort(F.collect_set("json_type")).alias("types"),
        F.sum("n_records").cast("bigint").alias("n_records"))
    return per.filter(F.size("types") >= 2)


def approx_field_cardinality(responses: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Distinct non-null values per collection and field; 0 for a field that is always null.

    One sketch of ``2 ** lg_buckets`` buckets per field, merged from partial sketches, so the
    responses are read once and no value is shuffled. Small counts come out exact.
    """
    # Sketches skip empty strings, so every value gets a letter in front.
    value = F.concat(F.lit("v"), json_text(F.col("value")))
    return (record_fields(records_of(responses)).groupBy("collection", "field")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_buckets)).cast("double").alias("approx_distinct")))


def client_display_names(responses: DataFrame, collection: str = "clients",
                         name_fields: Sequence[str] = CLIENT_NAME_FIELDS) -> DataFrame:
    recs = records_of(responses).filter(F.col("collection") == collection)
    names = [F.when(F.to_json(field(f)).startswith('"'), F.nullif(json_text(field(f)), F.lit(""))) for f in name_fields]
    own_id = integer_field("id")
    return recs.select(F.col("page").cast("int"), F.col("item_index").cast("int"), own_id.alias("id"),
                       F.coalesce(*names, own_id.cast("string")).alias("display_name"))


def first_records(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` records of each collection in (page, item_index) order.

    Only the first ``n`` records of each page can qualify, and Spark applies the rank limit
    per partition before the shuffle, so a large collection never gathers in one task.
    """
    w = Window.partitionBy("collection").orderBy("page", "item_index")
    return (records.filter(F.col("item_index") < n)
            .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn"))


def sample_first_records(responses: DataFrame, n: int = 5) -> DataFrame:
    """A deterministic sample: the first ``n`` records of each collection."""
    ranked = first_records(records_of(responses), n)
    return ranked.select("collection", F.col("page").cast("int"), F.col("item_index").cast("int"),
                         integer_field("id").alias("id"))


def current_response_pages(responses: DataFrame) -> DataFrame:
    """Per landed page: its current version, how often it was fetched, and its records."""
    fetches = responses.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("n_fetches"))
    return (record_counts(current_pages(responses)).join(fetches, PAGE_KEY)
            .select(*PAGE_KEY, "fetched_at", F.col("n_fetches").cast("bigint"), "n_records"))


def page_states(responses: DataFrame) -> DataFrame:
    """Per (collection, page): fetches, failed and unparsable fetches, and the current
    version as ``struct(fetched_at, body)`` (NULL when no fetch succeeded)."""
    fetched = accept_repeated_keys(responses).withColumn("_ok", F.when(F.col("status") == 200, parses(F.col("body"))))
    return fetched.groupBy(*PAGE_KEY).agg(*page_state_columns())


def page_state_columns() -> list[Column]:
    """The aggregates of a page's state; ``_ok`` says of a successful fetch whether its body parses."""
    return [F.count(F.lit(1)).alias("n"), count_if(F.col("status") != 200).alias("n_err"), count_if(~F.col("_ok")).alias("n_bad"),
            F.max(F.when(F.col("_ok"), F.struct("fetched_at", "body"))).alias("current")]


def described_pages(states: DataFrame) -> DataFrame:
    """Page states with the record count and declared total of the current version in place of its body.

    Both are NULL for a page without a successful fetch.
    """
    pages = accept_repeated_keys(states).select("*", F.col("current.body").alias("body")).drop("current")
    pages = pages.withColumns({"value": F.try_parse_json("body"), "is_current": F.col("body").isNotNull()})
    return record_counts(pages.withColumn("total", integer_field("total", "value")).drop("value"))


def landing_audit_from_pages(pages: DataFrame) -> DataFrame:
    """The per-collection landing audit from described page states."""
    sums = {"n_fetches": F.sum("n"), "n_pages": F.count(F.lit(1)), "n_refetched_pages": count_if(F.col("n") > 1),
            "n_error_fetches": F.sum("n_err"), "n_unparsable": F.sum("n_bad"), "n_current_pages": count_if(F.col("is_current")),
            "n_records": F.coalesce(F.sum("n_records"), F.lit(0))}
    first_total = F.min(F.when(F.col("total").isNotNull(), F.struct("page", "total")))["total"]
    return pages.groupBy("collection").agg(*(value.cast("bigint").alias(name) for name, value in sums.items()),
                                           first_total.cast("bigint").alias("declared_total"))


def response_landing_audit(responses: DataFrame) -> DataFrame:
    return landing_audit_from_pages(described_pages(page_states(responses)))


def profile_api_responses(responses: DataFrame) -> DataFrame:
    """One long profile table: declared totals, value distributions, fill rates and field
    types, as (section, collection, field, item, n, pct).

    All counts over records come from one aggregate, which is checkpointed before the sections
    are taken from it.
    """
    checkpoint_root(responses.sparkSession)
    pages = current_pages(responses)
    counts = record_counts_by(page_records(pages), DISTRIBUTION_FIELDS, FILL_SPECS, types=True).checkpoint(eager=True)
    names = responses.select("collection").distinct()
    nothing = F.lit(None)
    totals = names.join(declared_totals(pages), "collection", "left").select(
        F.lit("declared_total").alias("section"), "collection", nothing.cast("string").alias("field"),
        F.when(F.col("declared_total").isNotNull(), F.lit("available")).otherwise(F.lit("unavailable")).alias("item"),
        F.col("declared_total").cast("bigint").alias("n"), nothing.cast("double").alias("pct"))
    dist = value_distribution_of(counts).select(
        F.lit("value_distribution").alias("section"), "collection", "field", F.col("value").alias("item"), "n", "pct")
    fills = fill_rates_of(counts).select(
        F.lit("fill_rate").alias("section"), "collection", "field", F.col("test").alias("item"), F.col("filled").alias("n"), "pct")
    types = field_profile_of(counts).select(
        F.lit("field_type").alias("section"), "collection", "field", F.col("json_type").alias("item"),
        F.col("n_records").alias("n"), nothing.cast("double").alias("pct"))
    return totals.unionByName(dist).unionByName(fills).unionByName(types)
