"""Checks of stored tables against the declared column dictionary, and of the configuration.

The dictionary is fixed configuration. Per table, every not-null, length and allowed-value
rule becomes one ``count_if`` in a single aggregate, so each table is scanned once for them;
uniqueness is a partially aggregated ``groupBy`` per unique column and a foreign key an anti
join against the referenced column's distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import collect_fixed
from ..functions.values import clean_pct, count_if

RESULT_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


def _is_null(df: DataFrame, col: str) -> Column:
    c = F.col(f"`{col}`")
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rows(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def check_store_contract(dictionary: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per applicable rule of each dictionary column with its violation count.

    ``tables`` maps a table name to the table as stored (its own schema, not a declared one).
    """
    spark = dictionary.sparkSession
    entries = collect_fixed(dictionary.select(
        "table_name", "column_name", "nullable", "is_pk", "is_unique", "fk", "max_length",
        "allowed_values").dropDuplicates(["table_name", "column_name"]))
    parts: list[DataFrame] = []
    fixed_rows = []
    by_table: dict[str, list[tuple[str, str, Column]]] = {}
    for e in entries:
        df = tables.get(e.table_name)
        if df is None or e.column_name not in df.columns:
            fixed_rows.append((e.table_name, e.column_name, "present", 1))
            continue
        fixed_rows.append((e.table_name, e.column_name, "present", 0))
        c = F.col(f"`{e.column_name}`")
        specs = by_table.setdefault(e.table_name, [])
        if e.nullable is False:
            specs.append((e.column_name, "not_null", _is_null(df, e.column_name)))
        if e.max_length is not None:
            specs.append((e.column_name, "max_length",
                          F.coalesce(F.length(c.cast("string")) > e.max_length, F.lit(False))))
        if e.allowed_values is not None:
            specs.append((e.column_name, "allowed_values",
                          c.isNotNull() & ~F.coalesce(c.cast("string").isin(list(e.allowed_values)),
                                                      F.lit(False))))
        if e.is_pk or e.is_unique:
            counts = df.filter(c.isNotNull()).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(counts.agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
                                    .alias("violations"))
                         .select(F.lit(e.table_name).alias("table_name"),
                                 F.lit(e.column_name).alias("column_name"),
                                 F.lit("unique").alias("rule"),
                                 F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
                                 .alias("violations")))
        if e.fk:
            ref_table, _, ref_col = e.fk.partition(".")
            ref = tables.get(ref_table)
            # Distinct values with their row counts are joined, not every row.
            values = (df.filter(c.isNotNull()).groupBy(c.cast("string").alias("v"))
                      .agg(F.count(F.lit(1)).alias("n")))
            if ref is not None and ref_col in ref.columns:
                refs = ref.select(F.col(f"`{ref_col}`").cast("string").alias("v")).distinct()
                orphans = values.join(refs, "v", "left_anti")
            else:
                orphans = values
            parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
                F.lit(e.table_name).alias("table_name"), F.lit(e.column_name).alias("column_name"),
                F.lit("foreign_key").alias("rule"), F.col("violations").cast("bigint")))
    for table, specs in by_table.items():
        if not specs:
            continue
        agg = tables[table].agg(*[count_if(cond).alias(f"v{i}") for i, (_, _, cond)
                                  in enumerate(specs)])
        items = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                   F.lit(rule).alias("rule"),
                                   F.col(f"v{i}").cast("bigint").alias("violations"))
                          for i, (col, rule, _) in enumerate(specs)])
        parts.append(agg.select(F.inline(items)))
    mf = tables.get("market_facts")
    if mf is not None and {"source_code", "indicator_code", "global_avg_pct"} <= set(mf.columns):
        b = F.nanvl(F.col("global_avg_pct").cast("double"), F.lit(None).cast("double"))
        groups = (mf.groupBy("source_code", "indicator_code")
                  .agg(F.count_distinct(b).alias("n")))
        parts.append(groups.agg(count_if(F.col("n") > 1).alias("violations")).select(
            F.lit("market_facts").alias("table_name"), F.lit("global_avg_pct").alias("column_name"),
            F.lit("one_benchmark").alias("rule"), F.col("violations").cast("bigint")))
    out = _rows(spark, fixed_rows)
    for p in parts:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("violations") == 0, F.lit("OK"))
                          .otherwise(F.lit("ERROR")))


def _java_pattern_problem(spark: SparkSession, pattern: str) -> bool:
    """True when the JVM cannot compile ``pattern`` or it has no capturing group."""
    try:
        jp = spark.sparkContext._jvm.java.util.regex.Pattern.compile("(?iu)" + pattern)
        return jp.matcher("").groupCount() < 1
    except Exception:
        return True


def _problems(table: str, rows: DataFrame, problem: str, item: str = "indicator_code") -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.col(item).cast("string").alias("item"), F.lit(problem).alias("problem"))


def check_rule_config(spark: SparkSession, rules: DataFrame, overrides: DataFrame,
                      budgets: DataFrame, consistency: DataFrame) -> DataFrame:
    """Validate the configuration before an extraction or validation run: one row per problem, or
    one OK row per table. Only the different patterns come to the driver, for the JVM to compile."""
    codes = rules.select(F.col("code").alias("indicator_code")).distinct()
    benchmark = clean_pct(F.col("global_avg").cast("double"))
    patterns = rules.select(F.explode("patterns").alias("pattern"))
    faulty = [r.pattern for r in collect_fixed(patterns.distinct())
              if r.pattern is not None and _java_pattern_problem(spark, r.pattern)]
    named = consistency.select(F.explode(F.array("indicator_a", "indicator_b")).alias("indicator_code"))
    found = [
        _problems("indicator_rules", rules.groupBy("code").count().where("count > 1"), "duplicate_code", "code"),
        _problems("indicator_rules", rules.where(~F.col("band").isin(1, 2, 3)), "bad_band", "code"),
        _problems("indicator_rules", rules.where(~F.coalesce(benchmark.between(0, 100), F.lit(False))), "bad_benchmark", "code"),
        _problems("indicator_rules", rules.where(F.coalesce(F.size("patterns"), F.lit(0)) <= 0), "no_patterns", "code"),
        _problems("indicator_rules", patterns.where(F.col("pattern").isNull() | F.col("pattern").isin(faulty)), "bad_pattern", "pattern"),
        _problems("rule_overrides", overrides.join(codes, "indicator_code", "left_anti"), "unknown_indicator"),
        _problems("null_budgets", budgets.join(codes, "indicator_code", "left_anti"), "unknown_indicator"),
        _problems("null_budgets", budgets.where("allowed < 0"), "bad_budget"),
        _problems("consistency_rules", named.join(codes, "indicator_code", "left_anti"), "unknown_indicator"),
        _problems("consistency_rules", consistency.where(~F.coalesce(F.col("op").isin(">", "<"), F.lit(False))), "bad_op", "op")]
    problems = reduce(DataFrame.unionByName, found).withColumn("status", F.lit("ERROR"))
    tables = spark.createDataFrame([(t,) for t in ("indicator_rules", "rule_overrides", "null_budgets", "consistency_rules")], "table_name string")
    nothing = F.lit(None).cast("string")
    fine = tables.join(problems, "table_name", "left_anti").select("table_name", nothing.alias("item"), nothing.alias("problem"), F.lit("OK").alias("status"))
    return problems.unionByName(fine)


def require_valid_config(report: DataFrame) -> None:
    """Stop before extraction when the configuration has any ERROR."""
    bad = report.filter(F.col("status") == "ERROR").collect()
    if bad:
        raise ValueError("configuration errors: " + "; ".join(
            f"{r.table_name}: {r.problem} {r.item}" for r in bad))


def spark_type(declared: str) -> T.DataType:
    """The Spark type of a declared column type such as ``VARCHAR(50)``, ``DECIMAL(5,2)`` or
    ``TIMESTAMPTZ``. Lengths are not types in Spark; the ``max_length`` check enforces them."""
    t = (declared or "").strip().upper()
    base, _, args = t.partition("(")
    base = base.strip()
    if base in ("VARCHAR", "CHAR", "TEXT", "STRING"):
        return T.StringType()
    if base in ("INTEGER", "INT", "SERIAL"):
        return T.IntegerType()
    if base in ("BIGINT", "BIGSERIAL"):
        return T.LongType()
    if base in ("DECIMAL", "NUMERIC"):
        p, _, s = args.rstrip(")").partition(",")
        return T.DecimalType(int(p or 10), int(s or 0))
    if base in ("DOUBLE", "FLOAT", "DOUBLE PRECISION", "REAL"):
        return T.DoubleType()
    if base in ("TIMESTAMPTZ", "TIMESTAMP"):
        return T.TimestampType()
    if base in ("BOOLEAN", "BOOL"):
        return T.BooleanType()
    if base == "DATE":
        return T.DateType()
    raise ValueError(f"unknown declared type {declared!r}")


def schema_from_dictionary(dictionary: DataFrame, table: str) -> T.StructType:
    """The declared schema of one stored table, in dictionary order, from the column
    dictionary (a fixed table)."""
    rows = collect_fixed(dictionary.filter(F.col("table_name") == table)
                         .select("column_name", "data_type", "nullable")
                         .dropDuplicates(["column_name"]))
    order = {r.column_name: i for i, r in enumerate(
        collect_fixed(dictionary.filter(F.col("table_name") == table).select("column_name")))}
    rows = sorted(rows, key=lambda r: order[r.column_name])
    return T.StructType([T.StructField(r.column_name, spark_type(r.data_type),
                                       bool(r.nullable) if r.nullable is not None else True)
                         for r in rows])
