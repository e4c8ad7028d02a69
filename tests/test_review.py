"""Markets found on pages, disputed and unread figures, value histories and stored API records."""

import datetime as dt
import json
import os
import random
import re
from collections import Counter

from survey_indicators.config import Rule
from survey_indicators.operators import history, market_names, review
from survey_indicators.plans import extraction
from survey_indicators.schemas import API_RESPONSES, MARKET_FACTS
from survey_indicators.sources import record_store
from survey_indicators.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
TEXTS = "doc_id long, page_number int, band int, text string"
MAP = "doc_id long, page_number int, country_name string, country_code string"


def markets_by_hand(texts, page_map):
    """For each page, the mentions of each code: every free place of a name that no longer name's place holds."""
    names = {}
    for _, _, name, code in page_map:
        names.setdefault(" ".join(name.lower().split()), set()).add(code)
    found = {}
    for doc, page, _, text in texts:
        text = text.lower()
        places = [(i, i + len(n), n) for n in names if n for i in range(len(text)) if text.startswith(n, i)
                  and not text[i - 1:i].isalnum() and not text[i + len(n):i + len(n) + 1].isalnum()]
        for a, b, name in places:
            if not any(c <= a and b <= d and d - c > b - a for c, d, _ in places):
                found.setdefault((doc, page), Counter()).update(names[name])
    return {key: (None if list(n.values()).count(max(n.values())) > 1 else max(n, key=n.get), max(n.values())) for key, n in found.items()}


def test_markets_of_pages_equal_a_search_of_every_place(spark):
    page_map = [(1, 1, "Guinea", "GN"), (1, 2, "Papua  New Guinea", "PG"), (1, 3, "Congo (D.R.)", "CD"), (1, 4, "New", "NW"),
                (1, 5, "a b a", "AB"), (1, 6, "Shared", "S1"), (1, 7, "SHARED", "S2"), (1, 8, " ", "XX"), (1, 9, "(*)", "ST"), (1, 10, "Niger", "NE")]
    texts = [(1, 1, 1, "Papua New Guinea and guinea, Guinea!"), (1, 1, 2, "new Guinea"), (1, 2, 1, "In Papua New Guinea"), (1, 3, 1, "Congo (D.R.) or Congo (DxR)"),
             (1, 5, 1, "a b a b a"), (1, 6, 1, "shared"), (1, 9, 3, "see (*) and (*)"), (1, 10, 1, "Nigeria, Niger5"), (1, 11, 1, ""), (2, 1, 1, "Niger")]
    found = market_names.page_markets(spark.createDataFrame(texts, TEXTS), spark.createDataFrame(page_map, MAP)).collect()
    assert {(r.doc_id, r.page_number): (r.country_code, r.n_mentions) for r in found} == markets_by_hand(texts, page_map)
    assert {(r.doc_id, r.page_number): r.mapped_code for r in found}[1, 5] == "AB"


def test_found_page_map_serves_the_extraction(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    found = extraction.build_page_map(spark, base, scratch).collect()
    texts = [tuple(r) for r in extraction.band_texts(spark, base).collect()]
    given = [tuple(r) for r in read_table(spark, base, "page_map").collect()]
    assert {(r.doc_id, r.page_number): (r.country_code, r.n_mentions) for r in found} == markets_by_hand(texts, given)
    written = read_table(spark, scratch, "page_map")
    assert written.count() == sum(r.country_code is not None for r in found) > 0
    rules = [Rule("x", "x", "talent", 50.0, None, ("([0-9]+)%",))]
    assert extraction.extract.extract_market_indicators(read_table(spark, base, "report_words"), written, rules, []).where("value_pct > 0").count()


def test_disputed_values_follow_each_pattern_alone(spark):
    page = "doc_id long, page_number int, page_text string, band_1 string, band_2 string, band_3 string"
    rules = [Rule("two", "", "talent", 0.0, 1, ("a ([0-9]+)", "b ([0-9]+)")), Rule("same", "", "talent", 0.0, 1, ("a ([0-9]+)", "c ([0-9]+)")),
             Rule("page", "", "talent", 0.0, 2, ("a ([0-9]+)", "d ([0-9]+)")), Rule("none", "", "talent", 0.0, 3, ())]
    rows = [(1, 1, "a 5 b 7 c 05 d 9", "A 5 b 7 c 05", "d 9", "")]
    found = review.disputed_extractions(spark.createDataFrame(rows, page), rules).collect()
    # The second pattern of "page" hits its band, so it wins over the first one's hit on the page.
    assert sorted((r.indicator_code, r.value_pct, r.found_pcts) for r in found) == [("page", 9.0, [5.0, 9.0]), ("two", 5.0, [5.0, 7.0])]


def test_unread_statements_are_counted_by_wording(spark):
    texts = [(1, 1, 1, "Pay rose 12.5% here. Pay rose 3% here. 40% trust it! No figure."), (1, 2, 1, "pay ROSE 1,000% here."), (2, 1, 1, "Pay rose 7% here."),
             (2, 1, 2, "aa 5% aa"), (2, 1, 3, "")]
    rules = [Rule("x", "", "talent", 0.0, 1, ("([0-9]+)% trust",)), Rule("y", "", "talent", 0.0, 1, (r"(a)\1 [0-9]+%",))]
    found = review.unmatched_statements(spark.createDataFrame(texts, TEXTS), rules).collect()
    assert [tuple(r) for r in found] == [("pay rose #% here.", 4, 3, 2)]


def test_value_history_holds_what_was_known_at_any_time(spark):
    rng = random.Random(3)
    rows = [("S", "n", c, "i", "l", "talent", rng.choice([None, 1.0, 2.0, float("nan")]), None, 1, None, T0 + dt.timedelta(hours=rng.randint(0, 9)))
            for c in "ab" for _ in range(14)]
    spans = history.value_history(spark.createDataFrame(rows, MARKET_FACTS)).collect()
    assert all(a.value_pct != b.value_pct for a in spans for b in spans if a.country_code == b.country_code and a.valid_to == b.valid_from)
    for hour in range(10):
        at = T0 + dt.timedelta(hours=hour)
        known = {}
        for market in "ab":
            landed = [(r[10], -1 if r[6] is None or r[6] != r[6] else r[6]) for r in rows if r[2] == market and r[10] <= at]
            if landed:
                known[market] = max(landed)[1]
        naive = at.astimezone().replace(tzinfo=None)
        valid = [(s.country_code, -1 if s.value_pct is None else s.value_pct) for s in spans
                 if s.valid_from <= naive and (s.valid_to is None or s.valid_to > naive)]
        assert dict(valid) == known and len(valid) == len(known)


def test_stored_records_do_not_depend_on_the_loads(spark, scratch):
    rng = random.Random(5)
    # Made up: few pages, times and ids, so that fetches tie and records move between pages.
    rows = [(c, rng.randint(1, 2), rng.choice([200, 200, 500]), json.dumps([{"id": rng.choice([1, 2, 3, None, "4"]), "v": rng.randint(0, 99)} for _ in range(3)]),
             T0 + dt.timedelta(hours=rng.randint(0, 2))) for c in "ab" for _ in range(12)]
    best = {}
    for c, page, status, body, at in rows:
        for i, record in enumerate(json.loads(body)):
            if status == 200 and isinstance(record["id"], int):
                best.setdefault((c, record["id"]), []).append((at, page, body.encode(), i, record))
    expected = {}
    for key, found in best.items():
        last = max(found, key=lambda x: x[:4])
        expected[key] = (last[4], last[1], min(f[0] for f in found), last[0])
    results = []
    for name, parts in (("whole", [rows]), ("parts", [rows[1::2], rows[::2], rows[:5]])):
        for part in parts:
            record_store.load_responses(spark.createDataFrame(part, API_RESPONSES), f"{scratch}/{name}")
        stored = record_store.read_records(spark, f"{scratch}/{name}").collect()
        assert {(r.collection, r.id): (json.loads(r.record), r.page, r.first_fetched_at.astimezone(dt.timezone.utc),
                                               r.last_fetched_at.astimezone(dt.timezone.utc)) for r in stored} == expected
        aside = record_store.read_unidentified(spark, f"{scratch}/{name}").collect()
        results.append((sorted(stored), sorted(map(str, aside))))
    assert results[0] == results[1] and results[0][1]
    assert not re.search(r'"id":[0-9]', " ".join(results[0][1]))
