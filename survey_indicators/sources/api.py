"""Landed pages of a paginated JSON API: the current version of each page and its records.

A page is current when it is the latest successful, parsable fetch of its (collection, page):
a ``max`` over ``struct(fetched_at, body)``, which Spark folds map-side per page. Its records
are the ``items`` array of an object body, a bare array body, or else the first non-empty
array among the object's values in key order.

Bodies become variants, which keep the JSON type of every value: a string ``"true"`` is not the
boolean ``true``, and ``1.0`` is not an integer. Of a repeated key the last value counts, as in
most JSON readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["collection", "page"]


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session's JSON parser take objects that repeat a key, instead of refusing them."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parses(body: Column) -> Column:
    """True when the whole text is one JSON value.

    The parser stops after the first value and ignores what follows it. Text after the value,
    or a second value, can't stay valid both inside a list and inside an object.
    """
    return (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}"))).isNotNull())


def succeeded(responses: DataFrame) -> DataFrame:
    """The successful responses whose body is JSON."""
    return accept_repeated_keys(responses).filter((F.col("status") == 200) & parses(F.col("body")))


def current_pages(responses: DataFrame) -> DataFrame:
    """``(collection, page, fetched_at, body)`` of the current version of each page."""
    best = succeeded(responses).groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "body")).alias("m"))
    return best.select(*PAGE_KEY, F.col("m.fetched_at").alias("fetched_at"),
                       F.col("m.body").alias("body"))


def _array(value: Column, path: str = "$") -> Column:
    """The elements of a variant array, else NULL."""
    return F.try_variant_get(value, path, "array<variant>")


def body_records(value: Column, keys: Column) -> Column:
    """The records of a JSON body as an array of variants, NULL when there are none.

    ``value`` is the body as a variant, ``keys`` its keys in document order.
    """
    fields = F.try_variant_get(value, "$", "map<string,variant>")
    lists = F.transform(keys, lambda k: _array(F.try_element_at(fields, k)))
    return F.coalesce(_array(value, "$.items"), _array(value),
                      F.try_element_at(F.filter(lists, lambda x: F.size(x) > 0), F.lit(1)))


def page_records(pages: DataFrame, *more: str) -> DataFrame:
    """One row per record of the given pages: item_index (0-based) and the record as a variant.

    ``more`` names columns of the pages to keep."""
    parsed = accept_repeated_keys(pages).select(
        *PAGE_KEY, "fetched_at", *more, F.try_parse_json("body").alias("_value"), F.json_object_keys("body").alias("_keys"))
    return parsed.select(*PAGE_KEY, "fetched_at", *more,
                         F.posexplode(body_records(F.col("_value"), F.col("_keys"))).alias("item_index", "record"))


def record_counts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``n_records``, their number of records, in place of the body."""
    parsed = accept_repeated_keys(pages).withColumns({"_value": F.try_parse_json("body"), "_keys": F.json_object_keys("body")})
    n = F.coalesce(F.size(body_records(F.col("_value"), F.col("_keys"))), F.lit(0))
    return parsed.withColumn("n_records", F.greatest(n, F.lit(0)).cast("bigint")).drop("_value", "_keys", "body")


def json_type(value: Column) -> Column:
    """'string', 'integer', 'float', 'boolean', 'null', 'array' or 'object'; absent counts as null.

    Integers beyond 38 digits count as float.
    """
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), F.lit("null"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            # Only integers too long for a bigint are kept as decimals without a fraction of that length.
            .when((kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), F.lit("integer"))
            .when(kind.startswith("OBJECT"), F.lit("object"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("float")))


def json_text(value: Column) -> Column:
    """A string as it is, any other value as its JSON text; NULL for JSON null or an absent value."""
    text = F.to_json(value)
    whole = (json_type(value) == "float") & ~text.rlike("[.eE]")
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
            .when(text.startswith('"'), F.try_variant_get(value, "$", "string"))
            .when(whole, F.concat(text, F.lit(".0"))).otherwise(text))


def field(name: str, record: str = "record") -> Column:
    """A record's top-level value of this name as a variant, NULL when absent."""
    return F.try_variant_get(record, f"$.{name}", "variant")


def integer_field(name: str, record: str = "record") -> Column:
    """A record's top-level value of this name when it is a JSON integer that a bigint holds, else NULL."""
    value = field(name, record)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def record_fields(records: DataFrame) -> DataFrame:
    """One row per top-level field of each object record: field, value (a variant), json_type."""
    fields = F.try_variant_get("record", "$", "map<string,variant>")
    exploded = records.select(*PAGE_KEY, "item_index", F.explode(fields).alias("field", "value"))
    return exploded.withColumn("json_type", json_type(F.col("value")))
