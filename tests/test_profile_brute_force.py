"""API profile jobs against a plain-Python reading of the same landed pages."""

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from survey_indicators.plans import profiling


def _parse(body):
    try:
        return True, json.loads(body)
    except (ValueError, TypeError):
        return False, None


def _records(body):
    if isinstance(body, dict):
        if isinstance(body.get("items"), list):
            return body["items"]
        for v in body.values():
            if isinstance(v, list) and v:
                return v
        return []
    return body if isinstance(body, list) else []


def _type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _text(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


class Landed:
    def __init__(self, base):
        df = pd.read_parquet(os.path.join(base, "api_responses.parquet"))
        self.rows = df
        best = {}
        for r in df.itertuples():
            ok, parsed = _parse(r.body)
            if r.status == 200 and ok:
                k = (r.collection, r.page)
                cand = (r.fetched_at, r.body)
                if k not in best or cand > best[k][0]:
                    best[k] = (cand, parsed)
        self.current = {k: (v[0][0], v[0][1], v[1]) for k, v in best.items()}
        self.records = [(c, p, i, rec) for (c, p), (_, _, parsed) in sorted(self.current.items())
                        for i, rec in enumerate(_records(parsed))]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, Landed(base)


def test_records_and_ids(spark, landed):
    base, ref = landed
    got = {(r.collection, r.page, r.item_index): (r.id, json.loads(r.record))
           for r in profiling.unnest_response_records(spark, base).collect()}
    want = {(c, p, i): (rec.get("id") if isinstance(rec, dict) and _type(rec.get("id")) == "integer"
                        else None, rec) for c, p, i, rec in ref.records}
    assert got == want


def test_current_pages_and_audit(spark, landed):
    base, ref = landed
    got = {(r.collection, r.page): (r.n_fetches, r.n_records)
           for r in profiling.current_response_pages(spark, base).collect()}
    fetches = Counter(zip(ref.rows.collection, ref.rows.page))
    n_rec = Counter((c, p) for c, p, _, _ in ref.records)
    assert got == {k: (fetches[k], n_rec.get(k, 0)) for k in ref.current}
    audit = {r.collection: r for r in profiling.response_landing_audit(spark, base).collect()}
    for coll, grp in ref.rows.groupby("collection"):
        a = audit[coll]
        pages = Counter(grp.page)
        bad = sum(1 for s, b in zip(grp.status, grp.body) if s == 200 and not _parse(b)[0])
        assert (a.n_fetches, a.n_pages, a.n_refetched_pages, a.n_error_fetches, a.n_unparsable) == (
            len(grp), len(pages), sum(1 for n in pages.values() if n > 1),
            int((grp.status != 200).sum()), bad)
        assert a.n_current_pages == sum(1 for c, _ in ref.current if c == coll)


def test_totals(spark, landed):
    base, ref = landed
    firsts = {}
    for (c, p), (_, _, parsed) in sorted(ref.current.items()):
        t = parsed.get("total") if isinstance(parsed, dict) else None
        if _type(t) == "integer" and c not in firsts:
            firsts[c] = t
    got = {r.collection: r.declared_total for r in profiling.collection_totals(spark, base).collect()}
    assert got == {c: firsts.get(c) for c in set(ref.rows.collection)}


def test_value_distribution_and_fill_rates(spark, landed):
    base, ref = landed
    counts, totals = Counter(), Counter()
    fills = defaultdict(int)
    for c, _, _, rec in ref.records:
        totals[c] += 1
        rec = rec if isinstance(rec, dict) else {}
        for coll, f in (("candidates", "status"), ("candidates", "source"), ("pipeline", "stage")):
            if c == coll:
                v = rec.get(f)
                counts[(c, f, None if v is None else _text(v))] += 1
        if c == "candidates":
            fills["openToWork"] += rec.get("openToWork") is True
            for f in ("location", "company", "scrapedOn", "branche", "industry"):
                fills[f] += rec.get(f) is not None
            fills["skills"] += isinstance(rec.get("skills"), list) and len(rec["skills"]) > 0
        if c == "pipeline":
            fills["rejection_reason"] += any(
                bool(rec.get(k)) for k in ("rejectionReason", "rejection_reason"))
    got = {(r.collection, r.field, r.value): r.n
           for r in profiling.value_distribution(spark, base).collect()}
    assert got == dict(counts)
    rates = {r.field: (r.filled, r.records) for r in profiling.fill_rates(spark, base).collect()}
    for f, n in fills.items():
        coll = "pipeline" if f == "rejection_reason" else "candidates"
        assert rates[f] == (n, totals[coll]), f


def test_field_types_drift_and_cardinality(spark, landed):
    base, ref = landed
    types, values = Counter(), defaultdict(set)
    for c, _, _, rec in ref.records:
        if isinstance(rec, dict):
            for k, v in rec.items():
                types[(c, k, _type(v))] += 1
                if v is not None:
                    values[(c, k)].add(_text(v))
    prof = profiling.field_profile(spark, base).collect()
    assert {(r.collection, r.field, r.json_type): r.n_records for r in prof} == dict(types)
    assert all(r.example is None or len(r.example) <= 80 for r in prof)
    drift = {(r.collection, r.field): list(r.types)
             for r in profiling.collection_type_drift(spark, base).collect()}
    want = defaultdict(set)
    for (c, k, t) in types:
        if t != "null":
            want[(c, k)].add(t)
    assert drift == {k: sorted(v) for k, v in want.items() if len(v) > 1}
    card = {(r.collection, r.field): r.approx_distinct
            for r in profiling.approx_field_cardinality(spark, base).collect()}
    assert set(card) == set(values)
    for k, vs in values.items():
        n = len(vs)
        assert card[k] == n if n <= 100 else abs(card[k] - n) <= 0.05 * n, (k, card[k], n)


def test_display_names_and_samples(spark, landed):
    base, ref = landed
    want = {}
    for c, p, i, rec in ref.records:
        if c != "clients":
            continue
        rec = rec if isinstance(rec, dict) else {}
        name = next((rec[f] for f in ("name", "companyName", "clientName")
                     if isinstance(rec.get(f), str) and rec[f] != ""), None)
        rid = rec.get("id") if _type(rec.get("id")) == "integer" else None
        want[(p, i)] = name if name is not None else (str(rid) if rid is not None else None)
    got = {(r.page, r.item_index): r.display_name
           for r in profiling.client_display_names(spark, base).collect()}
    assert got == want
    first = defaultdict(list)
    for c, p, i, _ in sorted(ref.records, key=lambda x: (x[0], x[1], x[2])):
        if len(first[c]) < 5:
            first[c].append((p, i))
    got = defaultdict(list)
    for r in profiling.sample_first_records(spark, base).collect():
        got[r.collection].append((r.page, r.item_index))
    assert {c: sorted(v) for c, v in got.items()} == dict(first)


def test_combined_profile_matches_its_parts(spark, landed):
    base, _ = landed
    prof = profiling.profile_api_responses(spark, base).collect()
    by = defaultdict(dict)
    for r in prof:
        by[r.section][(r.collection, r.field, r.item)] = r.n
    assert by["value_distribution"] == {(r.collection, r.field, r.value): r.n for r in
                                        profiling.value_distribution(spark, base).collect()}
    assert by["fill_rate"] == {(r.collection, r.field, r.test): r.filled for r in
                               profiling.fill_rates(spark, base).collect()}
    assert by["field_type"] == {(r.collection, r.field, r.json_type): r.n_records for r in
                                profiling.field_profile(spark, base).collect()}
    assert {k[0]: v for k, v in by["declared_total"].items()} == {
        r.collection: r.declared_total for r in profiling.collection_totals(spark, base).collect()}
