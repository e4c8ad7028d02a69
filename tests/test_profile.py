"""API records: page versions, record lists, JSON types and fill tests on made-up pages."""

import datetime as dt
import json

from survey_indicators.operators import profile
from survey_indicators.schemas import API_RESPONSES

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    return spark.createDataFrame(
        [(c, p, s, b, T0 + dt.timedelta(hours=h)) for c, p, s, b, h in rows], API_RESPONSES)


def test_current_page_and_record_lists(spark):
    # Made-up API pages: an items envelope, a bare list, a list under another key,
    # a truncated body, an error and a later refetch.
    r = responses(spark, [
        ("candidates", 1, 200, json.dumps({"total": 4, "items": [{"id": 1}, {"id": 2}]}), 1),
        ("candidates", 1, 200, json.dumps({"total": 4, "items": [{"id": 1}, {"id": 2},
                                                                 {"id": 3}]}), 2),
        ("candidates", 2, 200, json.dumps([{"id": 4}]), 1),
        ("candidates", 3, 200, '{"total": 4, "items": [', 3),
        ("candidates", 3, 503, '{"error": "busy"}', 4),
        ("clients", 1, 200, json.dumps({"note": [], "data": [{"id": 7}], "more": [{"id": 8}]}), 1),
    ])
    recs = {(x.collection, x.page, x.item_index): x.id for x in profile.unnest_records(r).collect()}
    assert recs == {("candidates", 1, 0): 1, ("candidates", 1, 1): 2, ("candidates", 1, 2): 3,
                    ("candidates", 2, 0): 4, ("clients", 1, 0): 7}
    audit = {x.collection: x for x in profile.response_landing_audit(r).collect()}
    a = audit["candidates"]
    assert (a.n_fetches, a.n_pages, a.n_refetched_pages, a.n_error_fetches, a.n_unparsable,
            a.n_current_pages, a.n_records, a.declared_total) == (5, 3, 2, 1, 1, 2, 4, 4)
    assert audit["clients"].declared_total is None


def test_fill_tests_and_display_names(spark):
    cand = {"items": [{"id": 1, "location": "", "skills": [], "openToWork": "true"},
                      {"id": 2, "location": None, "skills": ["x"], "openToWork": True}]}
    pipe = {"items": [{"id": 1, "rejectionReason": ""}, {"id": 2, "rejection_reason": "late"},
                      {"id": 3, "rejectionReason": 0}]}
    clients = {"items": [{"id": 5, "name": "", "companyName": "Acme"},
                         {"id": 6, "name": None, "clientName": " "},
                         {"id": 7}, {"name": ""}]}
    r = responses(spark, [("candidates", 1, 200, json.dumps(cand), 0),
                          ("pipeline", 1, 200, json.dumps(pipe), 0),
                          ("clients", 1, 200, json.dumps(clients), 0)])
    fills = {x.field: (x.filled, x.records) for x in profile.fill_rates(r).collect()}
    assert fills["location"] == (1, 2)
    assert fills["skills"] == (1, 2)
    assert fills["openToWork"] == (1, 2)
    assert fills["rejection_reason"] == (1, 3)
    names = [x.display_name for x in profile.client_display_names(r).orderBy("item_index").collect()]
    assert names == ["Acme", " ", "7", None]


def test_types_and_drift(spark):
    body = {"items": [{"id": 1, "salaryMin": 100, "x": 1.0}, {"id": 2, "salaryMin": "200", "x": None}]}
    r = responses(spark, [("vacancies", 1, 200, json.dumps(body), 0)])
    types = {(x.field, x.json_type): x.n_records for x in profile.field_profile(r).collect()}
    assert types[("salaryMin", "integer")] == 1 and types[("salaryMin", "string")] == 1
    assert types[("x", "float")] == 1 and types[("x", "null")] == 1
    drift = {x.field: list(x.types) for x in profile.collection_type_drift(r).collect()}
    assert drift == {"salaryMin": ["integer", "string"]}
    card = {x.field: x.approx_distinct for x in profile.approx_field_cardinality(r).collect()}
    assert card == {"id": 2.0, "salaryMin": 2.0, "x": 1.0}


def test_cardinality_counts_empty_texts_but_not_nulls(spark):
    r = responses(spark, [("clients", 1, 200, json.dumps([{"a": "", "b": None}, {"a": "x", "b": None}]), 0)])
    card = {x.field: x.approx_distinct for x in profile.approx_field_cardinality(r).collect()}
    assert card == {"a": 2.0, "b": 0.0}


def test_items_that_are_no_objects_and_repeated_keys(spark):
    # Made-up items: a text, null, numbers, a list, and an object that repeats its id.
    body = '{"total": 9, "items": ["abc", null, 1.0, 7, [1], {"id": 1, "id": 2, "status": "new"}, "{}"], "total": 3}'
    r = responses(spark, [("candidates", 1, 200, body, 0)])
    found = {x.item_index: (x.id, json.loads(x.record)) for x in profile.unnest_records(r).collect()}
    assert found == {0: (None, "abc"), 1: (None, None), 2: (None, 1.0), 3: (None, 7), 4: (None, [1]),
                     5: (2, {"id": 2, "status": "new"}), 6: (None, "{}")}
    assert profile.collection_totals(r).first().declared_total == 3
    assert profile.current_response_pages(r).first().n_records == 7
    types = {(x.field, x.json_type): (x.n_records, x.example) for x in profile.field_profile(r).collect()}
    assert types == {("id", "integer"): (1, "2"), ("status", "string"): (1, "new")}


def test_profile_reads_each_body_once_for_all_counts(spark):
    r = responses(spark, [("candidates", 1, 200, json.dumps([{"status": "a"}, {"status": None}]), 0)])
    rows = {(x.section, x.field, x.item): (x.n, x.pct) for x in profile.profile_api_responses(r).collect()}
    assert rows[("value_distribution", "status", "a")] == (1, 50.0) and rows[("value_distribution", "status", None)] == (1, 50.0)
    assert rows[("fill_rate", "rejection_reason", "any_truthy")] == (0, None)
    assert rows[("field_type", "status", "null")] == (1, None) and rows[("declared_total", None, "unavailable")] == (None, None)
