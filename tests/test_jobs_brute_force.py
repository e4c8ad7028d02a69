"""Store contract, metadata upsert, loads, global build and overrides against pandas."""

import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from survey_indicators.plans import loading, validation
from survey_indicators.sources.tables import read_table

LOAD_TIME = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def pq(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def dec(v):
    v = clean(v)
    return None if v is None else Decimal(repr(float(v))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def explained(v, note):
    return clean(v) is None and isinstance(note, str) and note.startswith("not in report")


def test_store_contract(spark, base):
    d = pq(base, "column_dictionary").drop_duplicates(["table_name", "column_name"])
    tables = {t: pq(base, t) for t in ("source_registry", "market_facts", "global_facts")}
    want = {}
    for e in d.itertuples():
        t = tables.get(e.table_name)
        if t is None or e.column_name not in t.columns:
            want[(e.table_name, e.column_name, "present")] = 1
            continue
        want[(e.table_name, e.column_name, "present")] = 0
        col = t[e.column_name].map(clean)
        if not bool(e.nullable):
            want[(e.table_name, e.column_name, "not_null")] = int(col.isna().sum())
        if e.is_pk or e.is_unique:
            vc = col.dropna().value_counts()
            want[(e.table_name, e.column_name, "unique")] = int(vc[vc > 1].sum())
        if isinstance(e.fk, str) and e.fk:
            rt, rc = e.fk.split(".")
            ref = set(tables[rt][rc].dropna().astype(str))
            want[(e.table_name, e.column_name, "foreign_key")] = int(
                sum(1 for v in col.dropna().astype(str) if v not in ref))
        if not pd.isna(e.max_length):
            want[(e.table_name, e.column_name, "max_length")] = int(
                sum(1 for v in col.dropna().astype(str) if len(v) > e.max_length))
        if e.allowed_values is not None:
            allowed = set(e.allowed_values)
            want[(e.table_name, e.column_name, "allowed_values")] = int(
                sum(1 for v in col.dropna() if v not in allowed))
    mf = tables["market_facts"].assign(b=tables["market_facts"].global_avg_pct.map(clean))
    nb = mf.dropna(subset=["b"]).groupby(["source_code", "indicator_code"]).b.nunique()
    want[("market_facts", "global_avg_pct", "one_benchmark")] = int((nb > 1).sum())
    got = {(r.table_name, r.column_name, r.rule): r.violations
           for r in validation.check_store_contract(spark, base).collect()}
    assert got == want


def _latest_updates(up):
    return up.sort_values("submitted_at").groupby("source_code").tail(1).set_index("source_code")


def test_upsert(spark, base):
    reg, up = pq(base, "source_registry"), pq(base, "source_updates")
    last = _latest_updates(up)
    got = {r.source_code: r for r in
           loading.upsert_source_metadata(spark, base, LOAD_TIME).collect()}
    assert set(got) == set(reg.source_code) | set(up.source_code)
    for r in reg.itertuples():
        g = got[r.source_code]
        assert (g.id, g.source_name, g.edition, g.survey_year) == (
            r.id, r.source_name, r.edition, r.survey_year)
        if r.source_code in last.index:
            assert g.notes == clean(last.loc[r.source_code].notes)
            assert g.loaded_at.replace(tzinfo=None) == LOAD_TIME.replace(tzinfo=None)
        else:
            assert g.notes == clean(r.notes)
    new = sorted(set(up.source_code) - set(reg.source_code))
    top = int(reg.id.max()) if len(reg) else 0
    assert [got[c].id for c in new] == list(range(top + 1, top + 1 + len(new)))


def test_market_load(spark, base):
    mf = pq(base, "market_facts")
    reg, up = pq(base, "source_registry"), pq(base, "source_updates")
    meta = set(reg.source_code) | set(up.source_code)
    loaded = []
    for s, g in mf.groupby("source_code"):
        v = g.value_pct.map(clean)
        unexpl = sum(1 for a, n in zip(g.value_pct, g.extraction_note)
                     if clean(a) is None and not explained(a, n))
        oor = int(((v < 0) | (v > 100)).sum())
        dup = g.groupby(["country_code", "indicator_code"]).size()
        if unexpl == 0 and oor == 0 and int(dup[dup > 1].sum()) == 0 and s in meta:
            loaded.append(s)
    table = loading.load_market_facts(spark, base, LOAD_TIME).collect()
    assert sorted({r.source_code for r in table}) == sorted(loaded)
    assert len({r.id for r in table}) == len(table)
    want = sorted((r.source_code, r.country_code, r.indicator_code, dec(r.value_pct),
                   dec(r.global_avg_pct)) for r in mf[mf.source_code.isin(loaded)].itertuples())
    got = sorted((r.source_code, r.country_code, r.indicator_code, r.value_pct, r.global_avg_pct)
                 for r in table)
    assert got == want
    for r in table:
        if r.value_pct is not None and r.global_avg_pct is not None:
            assert r.deviation_pp == r.value_pct - r.global_avg_pct
        else:
            assert r.deviation_pp is None


def test_global_load_and_build(spark, base):
    gf, reg = pq(base, "global_facts"), pq(base, "source_registry")
    ids = dict(zip(reg.source_code, reg.id))
    load_ok, build_ok = [], []
    for s, g in gf.groupby("source_code"):
        v = g.value_pct.map(clean)
        unique = g.indicator_code.nunique() == len(g)
        in_range = not ((v < 0) | (v > 100)).any()
        if unique and in_range and s in ids:
            load_ok.append(s)
        if unique and in_range and v.notna().all():
            build_ok.append(s)
    table = loading.load_global_facts(spark, base, LOAD_TIME).collect()
    assert sorted({r.source_code for r in table}) == sorted(load_ok)
    assert all(r.source_id == ids[r.source_code] for r in table)
    for r in table:
        want = (None if r.value_pct is None or r.year_prev_pct is None
                else r.value_pct - r.year_prev_pct)
        assert r.change_pp == want
    built = loading.build_global_indicators(spark, base).collect()
    assert sorted({r.source_code for r in built}) == sorted(build_ok)
    assert len(built) == int(gf.source_code.isin(build_ok).sum())
    for r in built:
        if r.year_prev_pct is None:
            assert r.change_pp is None
        else:
            d = (Decimal(repr(r.value_pct)) - Decimal(repr(r.year_prev_pct))).quantize(
                Decimal("0.01"), ROUND_HALF_UP)
            assert r.change_pp == float(d)


def test_apply_overrides(spark, base):
    mf, ov = pq(base, "market_facts"), pq(base, "rule_overrides")
    got = sorted(((r.source_code, r.country_code, r.indicator_code, str(r.landed_at)[:19],
                   r.value_pct, r.extraction_note)
                  for r in validation.apply_overrides(spark, base).collect()), key=str)
    want = []
    for r in mf.itertuples():
        notes = [o.note for o in ov.itertuples() if o.indicator_code == r.indicator_code
                 and (r.country_code in list(o.entities)) == bool(o.inside)]
        v, n = (None, min(notes)) if notes else (clean(r.value_pct), r.extraction_note)
        want.append((r.source_code, r.country_code, r.indicator_code,
                     str(r.landed_at.tz_convert("UTC").tz_localize(None))[:19], v, n))
    assert got == sorted(want, key=str)


def test_indicator_matrix(spark, base):
    mf, rules = pq(base, "market_facts"), pq(base, "indicator_rules")
    codes = list(rules.code)
    mf = mf.assign(v=mf.value_pct.map(clean))
    means = mf.dropna(subset=["v"]).groupby(["source_code", "country_code", "indicator_code"]).v.mean()
    out = validation.indicator_matrix(spark, base)
    assert out.columns == ["source_code", "country_code", *codes]
    got = out.collect()
    assert len(got) == len(mf[["source_code", "country_code"]].drop_duplicates())
    for r in got:
        for c in codes:
            want = means.get((r.source_code, r.country_code, c))
            assert (r[c] is None and want is None) or abs(r[c] - want) < 1e-9
