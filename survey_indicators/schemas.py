"""Declared schemas of the input tables and of the stored tables."""

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REPORT_WORDS = _struct(("doc_id", L), ("page_number", I), ("word_seq", I), ("text", S),
                       ("x0", D), ("x1", D), ("top", D), ("bottom", D))
PAGE_MAP = _struct(("doc_id", L), ("page_number", I), ("country_name", S), ("country_code", S))
INDICATOR_RULES = _struct(("code", S), ("label", S), ("respondent_type", S), ("global_avg", D),
                          ("band", I), ("patterns", T.ArrayType(S)))
RULE_OVERRIDES = _struct(("indicator_code", S), ("entities", T.ArrayType(S)), ("inside", B),
                         ("note", S))
NULL_BUDGETS = _struct(("indicator_code", S), ("allowed", I))
CONSISTENCY_RULES = _struct(("indicator_a", S), ("op", S), ("indicator_b", S), ("description", S))
MARKET_FACTS = _struct(("source_code", S), ("country_name", S), ("country_code", S),
                       ("indicator_code", S), ("indicator_label", S), ("respondent_type", S),
                       ("value_pct", D), ("global_avg_pct", D), ("page_number", I),
                       ("extraction_note", S), ("landed_at", TS))
GLOBAL_FACTS = _struct(("source_code", S), ("theme", S), ("indicator_code", S),
                       ("indicator_label", S), ("respondent_type", S), ("value_pct", D),
                       ("year_prev_pct", D), ("notes", S), ("landed_at", TS))
SOURCE_REGISTRY = _struct(("id", L), ("source_code", S), ("source_name", S), ("edition", S),
                          ("survey_year", I), ("n_talent", I), ("n_employers", I),
                          ("n_markets", I), ("publication_url", S), ("notes", S),
                          ("loaded_at", TS))
SOURCE_UPDATES = _struct(("source_code", S), ("source_name", S), ("edition", S),
                         ("survey_year", I), ("n_talent", I), ("n_employers", I),
                         ("n_markets", I), ("publication_url", S), ("notes", S),
                         ("submitted_at", TS))
API_RESPONSES = _struct(("collection", S), ("page", I), ("status", I), ("body", S),
                        ("fetched_at", TS))
API_REQUESTS = _struct(("collection", S), ("page", I), ("page_limit", I), ("page_offset", L),
                       ("requested_at", TS), ("answered_at", TS))
COLUMN_DICTIONARY = _struct(("table_name", S), ("column_name", S), ("data_type", S),
                            ("nullable", B), ("is_pk", B), ("fk", S), ("description", S),
                            ("example", S), ("notes", S), ("max_length", I), ("is_unique", B),
                            ("allowed_values", T.ArrayType(S)))

TABLES = {
    "report_words": REPORT_WORDS,
    "page_map": PAGE_MAP,
    "indicator_rules": INDICATOR_RULES,
    "rule_overrides": RULE_OVERRIDES,
    "null_budgets": NULL_BUDGETS,
    "consistency_rules": CONSISTENCY_RULES,
    "market_facts": MARKET_FACTS,
    "global_facts": GLOBAL_FACTS,
    "source_registry": SOURCE_REGISTRY,
    "source_updates": SOURCE_UPDATES,
    "api_responses": API_RESPONSES,
    "api_requests": API_REQUESTS,
    "column_dictionary": COLUMN_DICTIONARY,
}

DEC = T.DecimalType(5, 2)

# Stored market fact columns, in stored order, without the surrogate id and lineage.
STORED_FACT_COLUMNS = ["source_code", "country_name", "country_code", "indicator_code",
                       "indicator_label", "respondent_type", "value_pct", "global_avg_pct",
                       "page_number", "extraction_note"]

# Columns the validator needs before any check can run.
REQUIRED_FACT_COLUMNS = ["country_name", "country_code", "indicator_code", "indicator_label",
                         "respondent_type", "value_pct", "global_avg_pct", "page_number",
                         "extraction_note"]

REQUIRED_GLOBAL_COLUMNS = ["theme", "indicator_code", "indicator_label", "respondent_type", "value_pct"]

# Stored tables, partitioned by source_code.
MARKET_STORE = T.StructType([
    T.StructField("id", L), T.StructField("source_id", L), T.StructField("source_code", S),
    T.StructField("country_name", S), T.StructField("country_code", S),
    T.StructField("indicator_code", S), T.StructField("indicator_label", S),
    T.StructField("respondent_type", S), T.StructField("value_pct", DEC),
    T.StructField("global_avg_pct", DEC), T.StructField("deviation_pp", DEC),
    T.StructField("page_number", I), T.StructField("extraction_note", S),
    T.StructField("loaded_at", TS)])
GLOBAL_STORE = T.StructType([
    T.StructField("source_id", L), T.StructField("source_code", S), T.StructField("theme", S),
    T.StructField("indicator_code", S), T.StructField("indicator_label", S),
    T.StructField("respondent_type", S), T.StructField("value_pct", DEC),
    T.StructField("year_prev_pct", DEC), T.StructField("change_pp", DEC),
    T.StructField("notes", S), T.StructField("loaded_at", TS)])

# Facts as extracted from report documents, stored in buckets of documents.
DOCUMENT_STORE = T.StructType([
    T.StructField("doc_id", L), T.StructField("page_number", I), T.StructField("country_name", S),
    T.StructField("country_code", S), T.StructField("indicator_code", S),
    T.StructField("indicator_label", S), T.StructField("respondent_type", S),
    T.StructField("value_pct", DEC), T.StructField("global_avg_pct", DEC),
    T.StructField("deviation_pp", DEC), T.StructField("extraction_note", S),
    T.StructField("loaded_at", TS)])

# One row per source and completed load.
LOAD_HISTORY = T.StructType([
    T.StructField("source_code", S), T.StructField("load_time", TS),
    T.StructField("removed_rows", L), T.StructField("written_rows", L)])
