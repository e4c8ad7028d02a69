"""Gaps of a harvest, candidates with their records, editions and the load history on made-up rows."""

import datetime as dt
import json
import os
import random

from survey_indicators.operators import editions, harvest
from survey_indicators.plans import loading, profiling
from survey_indicators.schemas import API_REQUESTS, API_RESPONSES, GLOBAL_FACTS

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_gaps_equal_a_count_of_every_position(spark, monkeypatch):
    monkeypatch.setattr(harvest, "SPAN", 10)
    rng = random.Random(7)
    ranges = [(c, a, a + rng.randint(0, 12)) for c in "abc" for a in rng.choices(range(200), k=14)] * 2
    ends = {"a": 150, "b": None, "c": 260, "d": 5, "e": None}
    found = harvest.uncovered_ranges(spark.createDataFrame(ranges, "collection string, first long, last long"),
                                     spark.createDataFrame(list(ends.items()), "collection string, end long")).collect()
    missing = set()
    for name, end in ends.items():
        held = {p for c, a, b in ranges if c == name for p in range(a, b + 1)}
        missing |= {(name, p) for p in range(max(held, default=-1) + 1 if end is None else end) if p not in held}
    assert {(r.collection, p) for r in found for p in range(r.first_position, r.last_position + 1)} == missing
    assert sum(r.n_missing for r in found) == len(missing)
    assert not any((r.collection, r.last_position + 1) in missing for r in found)


def test_short_pages_are_listed(spark):
    pages = [("c", 1, 200, json.dumps({"total": 9, "items": [1, 2, 3]}), T0), ("c", 2, 200, json.dumps([4, 5]), T0)]
    asked = [("c", 1, 3, 0, T0, T0), ("c", 2, 3, 5, T0, T0), ("c", 2, 3, 5, T0, T0), ("c", 3, 3, 7, T0, None)]
    gaps, short = harvest.harvest_gaps(spark.createDataFrame(asked, API_REQUESTS), spark.createDataFrame(pages, API_RESPONSES))
    assert sorted(tuple(r)[1:] for r in gaps.collect()) == [(3, 4, 2), (7, 8, 2)]
    assert [(r.page, r.page_limit, r.n_records) for r in short.collect()] == [(2, 3, 2)]


def test_unmatched_records_are_set_aside(spark, data_root, scratch):
    rows = [("candidates", 1, [{"id": 1, "status": "new"}, {"id": 1, "status": ""}, {"name": "no id"}]),
            ("pipeline", 1, [{"id": 5, "candidateId": 1, "stage": "b"}, {"candidateId": 1, "stage": "a"}, {"candidateId": 1, "stage": "a"},
                             {"id": 6, "candidateId": 9}, {"id": 7, "candidateId": "1"}]),
            ("candidate-notes", 1, [{"id": 5, "candidateId": 1}, {"id": 8}]), ("clients", 1, [{"id": 1}])]
    responses = spark.createDataFrame([(c, p, 200, json.dumps(items), T0) for c, p, items in rows], API_RESPONSES)
    overview, unmatched = harvest.candidate_overview(harvest.candidate_records(responses))
    assert [tuple(r) for r in overview.collect()] == [(1, "", None, 3, ["a", "b"], 0, 1)]
    assert sorted((r.collection, r.id, r.candidate_id) for r in unmatched.collect()) == [
        ("candidate-notes", 8, None), ("pipeline", 6, 9), ("pipeline", 7, None)]
    base = os.path.join(data_root, "sf0.001")
    assert profiling.candidate_overview(spark, base, scratch).count() == spark.read.parquet(f"{scratch}/candidates").count()
    assert "record" in spark.read.parquet(f"{scratch}/unmatched").columns


def test_quoted_figures_with_ties_and_missing_editions(spark):
    def row(source, code, value, quoted, hours=0):
        return (source, "t", code, "l", "talent", value, quoted, None, T0 + dt.timedelta(hours=hours))

    rows = [row("S_A_2020", "x", 10.0, None), row("S_A_2021", "x", 10.0, None), row("S_A_2023", "x", 12.0, 10.0),
            row("S_A_2023", "x", 11.0, 99.0, -1), row("S_A_2024", "y", 1.0, None), row("S_A_2025", "x", 5.0, 12.0),
            row("S_A_2025", "x", 6.0, 12.0), row("S_A_2025", "y", float("nan"), 2.0), row("other", "x", 1.0, 1.0), row("T_2025", "x", 3.0, 10.0)]
    found = editions.restated_previous(spark.createDataFrame(rows, GLOBAL_FACTS)).collect()
    assert sorted(((r.series, r.survey_year, r.indicator_code), r.stated_prev_pct, r.prev_year, r.published_pct, r.difference_pp, r.matched_year)
                  for r in found) == [
        (("S_A", 2023, "x"), 10.0, 2021, 10.0, 0.0, 2021), (("S_A", 2025, "x"), 12.0, 2024, None, None, 2023),
        (("S_A", 2025, "y"), 2.0, 2024, 1.0, 1.0, None), (("T", 2025, "x"), 10.0, None, None, None, None)]


def test_later_loads_leave_the_history_as_it_was(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    whole = loading.source_load_history(spark, base).orderBy("load_time").collect()
    middle = whole[len(whole) // 2].load_time.replace(tzinfo=dt.timezone.utc)
    part = loading.source_load_history(spark, base, scratch, until=middle).collect()
    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(scratch) for f in names}
    assert 0 < len(part) < len(whole)
    for _ in range(2):
        assert sorted(loading.source_load_history(spark, base, scratch).collect()) == sorted(whole)
    after = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(scratch) for f in names}
    assert files.items() <= after.items()
