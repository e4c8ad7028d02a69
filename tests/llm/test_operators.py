"""Small made-up corpora with odd rows: nulls, empty texts, ties, repeated rows, empty tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from survey_indicators.llm import (compression, decontamination, fuzzy_lines, mixing, pseudo_likelihood, simhash, toxicity,
                                   url_filter, warc)

DOC = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(400)]


def texts(words, n, length, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=length)) for _ in range(n)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "a") for i, t in rows], DOC)


def test_compression_counts_and_verdicts(spark, words):
    good = texts(words, 1, 400)[0]
    rows = [(1, good), (2, "spam and eggs " * 100), (3, None), (4, ""), (5, "a a a a\n\na a a a"), (5, "a a a a\n\na a a a")]
    out = compression.judge(compression.measure(documents(spark, rows)), compression.Limits()).collect()
    got = {r.doc_id: r for r in out}
    assert len(out) == 6 and got[1].kept and not any(got[i].kept for i in (2, 3, 4, 5))
    assert (got[5].n_words, got[5].word_chars, got[5].n_dup_lines, got[5].n_repeat_words) == (8, 8, 1, 8)


def test_limits_follow_good_documents_without_a_jump(spark):
    def usual(n):
        good = spark.range(n).selectExpr("100L AS n_words", "0L AS n_repeat_words", "shiftleft(512L, int(id % 5)) AS n_bytes", "3.0D AS ratio")
        return compression.fit_limits(good).usual(12.0)

    few, less, more, many = map(usual, (0, 199, 200, 100_000))
    assert few == pytest.approx(compression.Limits().usual(12.0)) and many == pytest.approx(3, abs=0.01)
    assert few < less < more < many and more - less < 0.01
    # Base64 noise of 4,096 bytes shrinks to 1 : 1.31.
    noise = spark.range(1).select(compression.fit_limits(spark.createDataFrame([], compression._MEASURES)).holds(F.lit(4096), F.lit(1.31)))
    assert not noise.first()[0]


def test_flow_prefers_first_copies_and_reroutes():
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 20.0, "b": 6.0})
    assert sum(taken.values()) == pytest.approx(26)
    # 22 words are there once; only 4 may come a second time.
    assert sum(max(0, taken[p] - n) for p, n in {("a",): 10, ("a", "b"): 10, ("b",): 2}.items()) == pytest.approx(4)


def test_targets_stop_at_three_times_the_size():
    targets = mixing.fair_targets({"a": 10, "b": 1000, None: 100}, {"a": 3, "b": 1, None: 2})
    assert targets["a"] == 30 and targets[None] == 300 and targets["b"] == pytest.approx(780)


def test_mix_keeps_columns_and_agrees_with_itself(spark, words):
    rows = [(i, t, "ab"[i % 2], i) for i, t in enumerate(texts(words, 60, 30))] + [(90, None, None, 0), (91, "", "a", 0)]
    df = spark.createDataFrame(rows, DOC + ", copies int")
    once, again = (sorted(map(tuple, mixing.mixed(df).collect())) for _ in range(2))
    assert once == again and mixing.mixed(df).columns == df.columns
    assert mixing.mixed(df.limit(0)).count() == 0


def test_mix_takes_the_nearest_document_where_none_fits(spark, words):
    # Targets are 67 and 133 words; one document of 100 comes nearest to both.
    df = spark.createDataFrame([(i, t, "ab"[i]) for i, t in enumerate(texts(words, 2, 100))], DOC)
    assert sorted(r.source for r in mixing.mixed(df).collect()) == ["a", "b"]


def test_archives_round_trip(spark, scratch):
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    pages = spark.createDataFrame([(3, "http://a/x y", html), (1, None, html), (2, "http://b", None), (4, "http://c", "")],
                                  "page_id long, url string, html string")
    records = warc.read_records(spark, warc.write_archives(pages, f"{scratch}/w")).cache()
    assert records.count() == 12
    got = {r.metadata[0].fields["page-id"]: r for r in warc.assemble(records).collect()}
    assert {k: r.type for k, r in got.items()} == {"1": "response", "3": "revisit", "2": "response", "4": "revisit"}
    assert bytes(got["1"].payload).decode() == html and got["3"].refers_to == got["1"].capture_id
    assert all(r.n_request == 1 and r.n_metadata == 1 and r.request[0].record_id for r in got.values())


def test_captures_keep_all_their_records(spark):
    # Made-up records: three of metadata, one of them twice, and a capture that none names.
    rows = [("r1", "response", ["q1"], {}), ("r2", "response", [], {}), ("q1", "request", ["r1"], {}),
            *((f"m{i}", "metadata", ["r1"], {"note": str(i)}) for i in (3, 1, 2, 2))]
    records = spark.createDataFrame([(*row, None) for row in rows], "record_id string, type string, concurrent_to array<string>, fields map<string,string>, date string")
    got = {r.capture_id: r for r in warc.assemble(records).collect()}
    assert [(m.record_id, m.fields["note"]) for m in got["r1"].metadata] == [("m1", "1"), ("m2", "2"), ("m3", "3")]
    assert {k: (r.n_request, r.n_metadata) for k, r in got.items()} == {"r1": (1, 3), "r2": (0, 0)}


def test_leaks_match_brute_force(spark, words):
    items = texts(words, 12, 20, 7)
    rng, rows = random.Random(3), []
    for i, text in enumerate(texts(words, 40, 120, 9)):
        own, at = items[i % 12].split(), rng.randrange(100)
        for _ in range(i % 4):
            own[rng.randrange(len(own))] = "changed"
        parts = text.split()
        rows.append((i, " ".join(parts[:at] + (own if i % 3 else []) + parts[at:])))
    rows += [(90, None), (91, ""), (92, items[0]), (92, items[0])]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "too short"), (52, "...")], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 12) for i in range(40) if i % 3} | {(92, 0)}
    clean = decontamination.without_contaminated(documents(spark, rows), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i in range(40) if not i % 3} | {90, 91}


def test_short_items_are_found_exactly(words):
    items = [(1, "One two"), (2, "one"), (3, "one two three"), (4, "four"), (5, "one two"), (6, texts(words, 1, 30)[0])]
    found = set(decontamination.Index(items).search([b"", b"zero one two, one", b"two three one x", b"Four", b"one two three"]))
    assert found == {(1, 1, 0, 1), (1, 2, 0, 1), (1, 5, 0, 1), (2, 2, 0, 2), (3, 4, 0, 0), (4, 1, 0, 0), (4, 2, 0, 0), (4, 3, 0, 0), (4, 5, 0, 0)}
    assert set(decontamination.Index(items[:2]).search([b"one two"])) == {(0, 1, 0, 0), (0, 2, 0, 0)}


def test_items_that_the_walks_miss_are_compared_everywhere(words, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_WALKS", 0)
    items = texts(words, 3, 20, 7)
    index = decontamination.Index(list(enumerate(items)))
    changed = " ".join(["new", *items[1].split()[:9], "new", *items[1].split()[10:]])
    assert index.missed == {0, 1, 2}
    assert {(text, item) for text, item, *_ in index.search([changed.encode(), b"nothing", items[2].encode()])} == {(0, 1), (2, 2)}


def test_probes_find_every_near_pair():
    rng = np.random.default_rng(2)
    sample = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    for total in (300, 10**6, 10**10):
        masks = np.array(simhash.plan_probes(sample, total), np.uint64)
        for _ in range(2000):
            flip = np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, 3, replace=False).astype(np.uint64))
            assert ((flip & masks) == 0).any()


def test_groups_of_odd_documents(spark, words):
    text = texts(words, 1, 300)[0]
    rows = [(5, text), (3, text + " end"), (9, "alone in the dark"), (7, None), (6, ""), (5, text)]
    got = {r.doc_id: r.component_id for r in simhash.near_groups(documents(spark, rows)).collect()}
    assert got == {5: 3, 3: 3, 9: 9, 7: 6, 6: 6}
    assert simhash.near_groups(documents(spark, [])).count() == 0


def test_groups_equal_brute_force_with_missing_ids(spark, words):
    rng, rows = random.Random(12), []
    for text in texts(words, 12, 150, 13):
        # Made-up chains of small changes, so that some documents are linked only through others.
        for _ in range(6):
            own = text.split()
            own[rng.randrange(len(own))] = rng.choice(words)
            text = " ".join(own)
            rows.append((rng.choice([None, len(rows), len(rows)]), text))
    prints = [simhash.fingerprint(text.encode(), 3) & (1 << 64) - 1 for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    assert len(least) < len(rows)
    found = simhash.near_groups(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.fp & (1 << 64) - 1, r.component_id) for r in found), key=str) == sorted(
        ((row[0], fp, least[g]) for row, fp, g in zip(rows, prints, group)), key=str)


def test_one_row_of_each_group_stays(spark, words):
    one, two, three, four = texts(words, 4, 300, 5)
    rows = [(None, one), (None, two), (None, two), (5, three), (5, three), (4, three + " end"), (5, four), (8, one + " end"), (None, None)]
    left = simhash.one_of_each_group(documents(spark, rows))
    assert left.columns == ["doc_id", "text", "source"]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(8, one + " end"), (None, two), (4, three + " end"), (5, four), (None, None)], key=str)
    assert simhash.one_of_each_group(documents(spark, [])).count() == 0


def test_lines_that_nearly_repeat(spark, words):
    line = texts(words, 1, 30)[0]
    rows = [(1, f"{line}\n\nsecond line here"), (2, f"new words come first\n{line[:-3]}xyz\n"), (3, None), (4, ""), (5, f"  {line.upper()}")]
    got = {r.doc_id: (r.text, r.n_removed) for r in fuzzy_lines.without_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("new words come first\n", 1), 3: (None, 0), 4: ("", 0), 5: ("", 1)}


def test_lines_without_spaces_that_nearly_repeat(spark):
    # Made-up lines of 100 characters; each comes again with another fifth character.
    rng = random.Random(6)
    lines = ["".join(rng.choices("天地玄黄宇宙洪荒日月盈昃", k=100)) for _ in range(10)]
    rows = [*enumerate(lines), *((10 + i, f"{line[:4]}x{line[5:]}") for i, line in enumerate(lines))]
    found = fuzzy_lines.repeated_lines(documents(spark, rows).withColumn("row", F.col("doc_id"))).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(10 + i, i) for i in range(10)}


def test_similar_lines_equal_brute_force(spark, words):
    rng, lines = random.Random(8), []
    for line in texts(words, 60, 40, 21):
        # Made-up variants: up to three of forty words changed, some of them several times over.
        for _ in range(8):
            own = rng.choice([line, lines[-1] if lines else line]).split()
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = rng.choice(words)
            lines.append(" ".join(own))
    lines = sorted({*lines, "short", "shor", *(f"{w} " * 50 for w in ("alpha", "bravo"))})
    sets = [{line[i:i + 9] for i in range(max(1, len(line) - 8))} for line in lines]
    similar = [(i, j) for i in range(len(lines)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    df = spark.createDataFrame(list(enumerate(lines)), "node long, line string").repartition(4)
    found = {r.node: r.component for r in fuzzy_lines.line_groups(df).collect()}
    joined = sum(found.get(i, -1) == found.get(j, -2) for i, j in similar)
    assert len(similar) > 100 and joined == len(similar)
    assert set(found) <= {i for pair in similar for i in pair}


def test_no_similar_pair_is_lost_to_a_third_line(spark, words):
    # Made-up lines in threes: the second and third differ from the first in ever more words.
    rng, lines = random.Random(5), []
    for _ in range(400):
        first = rng.choices(words, k=60)
        second = [*first[:26], *rng.choices(words, k=6), *first[32:]]
        lines += [" ".join(x) for x in (first, second, [*second[:40], *rng.choices(words, k=5), *second[45:]])]
    sets = [{line[i:i + 9] for i in range(len(line) - 8)} for line in lines]
    similar = [(i, j) for k in range(0, len(lines), 3) for i, j in ((k, k + 1), (k, k + 2), (k + 1, k + 2))
               if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    df = spark.createDataFrame(list(enumerate(lines)), "node long, line string").repartition(4)
    found = {r.node: r.component for r in fuzzy_lines.line_groups(df).collect()}
    assert len(similar) > 400 and all(found[i] == found[j] for i, j in similar)


def test_large_bands_are_cut_and_joined_again(spark, words, monkeypatch):
    line = texts(words, 1, 60, 3)[0]
    df = spark.createDataFrame([(i, f"{line} {i}") for i in range(300)], "node long, line string").repartition(3)
    monkeypatch.setattr(fuzzy_lines, "PIECE", 20)
    assert {r.component for r in fuzzy_lines.line_groups(df).collect()} == {0} and fuzzy_lines.line_groups(df).count() == 300


def test_blank_lines_and_rows_without_a_key_of_their_own(spark):
    rows = [(None, "same line of words here\r\n\r\n\t\r\nother things are said\r\n"), (None, "same line of words here"), (2, "Same line of words here\r\n\r\n"),
            (2, "Same line of words here\r\n\r\n"), (3, None)]
    df = spark.createDataFrame([(i, t, "a", "r") for i, t in rows], DOC + ", row string")
    out = fuzzy_lines.without_repeated_lines(df)
    assert out.columns == [*df.columns, "n_removed"]
    assert sorted(((r.doc_id, r.text, r.n_removed, r.row) for r in out.collect()), key=str) == sorted(
        [(2, rows[2][1], 0, "r"), (2, "\r\n", 1, "r"), (3, None, 0, "r"), (None, "\r\n\t\r\nother things are said\r\n", 1, "r"), (None, "", 1, "r")], key=str)


def test_model_prefers_the_corpus_to_shuffled_words(spark):
    # Made-up text with a fixed order, which a two-sided model can learn.
    line = "one two three four five six seven eight nine ten " * 40
    rng = random.Random(1)
    mixed = line.split()
    rng.shuffle(mixed)
    df = documents(spark, [*((i, line) for i in range(40)), (90, " ".join(mixed)), (91, None)])
    got = {r.doc_id: r for r in pseudo_likelihood.score(df, *pseudo_likelihood.train(df, rounds=3)).collect()}
    assert got[0].mean_log_likelihood > got[90].mean_log_likelihood + 0.5
    assert got[91].log_likelihood == 0 and got[91].mean_log_likelihood is None


def test_rare_words_score_by_their_own_counts(spark):
    # Made-up words with one ending, more than have a symbol of their own: each is there once, one of the rare ones three times.
    names = [f"{a}{b}{c}ing" for a in "bcdfghklmn" for b in "aeiou" for c in "bcdfghklmn"]
    common, rare = names[:250], names[250:]
    df = documents(spark, [(0, " ".join(common * 5 + rare + rare[:1] * 2)), (1, rare[0]), (2, rare[1]), (2, rare[1]), (3, "unheardofing")])
    vocabulary, network, counts = pseudo_likelihood.train(df.where("doc_id = 0"))
    assert not {rare[0], rare[1]} & set(vocabulary.symbols) and vocabulary.rare.sum() == 1502 - 5 * len(vocabulary.symbols)
    got = [(r.doc_id, r.log_likelihood) for r in pseudo_likelihood.score(df, vocabulary, network, counts).collect()]
    assert len(got) == 5 and dict(got)[1] == pytest.approx(dict(got)[2] + np.log(3)) and dict(got)[3] == pytest.approx(dict(got)[2])


def test_words_are_numbered_once_for_learning_and_scoring(spark, monkeypatch):
    df, calls, number = documents(spark, [(1, "some words"), (2, None), (3, "")]), [], pseudo_likelihood.in_symbols
    monkeypatch.setattr(pseudo_likelihood, "in_symbols", lambda *given: calls.append(1) or number(*given))
    monkeypatch.setattr(pseudo_likelihood, "read_table", lambda *_: df)
    assert {r.doc_id: r.n_words for r in pseudo_likelihood.likelihood_scores(spark, "").collect()} == {1: 2, 2: 0, 3: 0} and len(calls) == 1


def test_vocabulary_grows_and_every_word_is_learned_once(spark):
    sizes = [len(pseudo_likelihood.vocabulary_of(spark.range(n).selectExpr("string(id) AS word", "id AS n")).symbols) for n in (0, 10, 10_000, 90_000)]
    assert sizes == [0, 10, 800, 2400]
    turns = [pseudo_likelihood._of_turn(np.array([5, 0, 1, 8]), turn, 3) for turn in range(3)]
    assert (np.sum(turns, axis=0) == 1).all() and len(turns[0]) == 14


def test_a_word_costs_the_cube_root_of_the_vocabulary():
    made = [pseudo_likelihood.Vocabulary([str(i) for i in range(n)], np.zeros(64)) for n in (1_000, 100_000)]
    assert [x.branches for x in made] == [12, 48]


def test_likelihoods_equal_those_worked_out_turn_by_turn():
    size, random = 4, np.random.default_rng(2)
    network = pseudo_likelihood.Network(size)
    network.all[:] = random.normal(0, 0.5, len(network.all))
    symbols, hidden = np.array([0, 0, *random.integers(1, size ** 3, 20), 0, 0, 7, 0, 0]), pseudo_likelihood.HIDDEN
    expected = []
    for at in np.flatnonzero(symbols):
        near = [network.near[symbols[at + shift], i * hidden:(i + 1) * hidden] for i, shift in enumerate((-2, -1, 1, 2))]
        a, b, c = symbols[at] // 16, symbols[at] // 4 % 4, symbols[at] % 4
        each = np.split(np.tanh(sum(near)) @ network.turns, 3)
        logits = [network.bias[row] + x for row, x in zip((0, 1 + a, 5 + 4 * a + b), each)]
        expected.append(sum(x[own] - np.log(np.exp(x).sum()) for x, own in zip(logits, (a, b, c))))
    assert network.log_likelihood(symbols[None]) == pytest.approx(expected, rel=1e-4)


def test_word_counts_equal_a_count_by_hand(spark):
    texts = ["One one, two-TWO\t\x0bthree\r\n\n one", " \u00c9t\u00e9 \u00e9t\u00e9\u00a0one \u5929\u5730, x_1", "", None, "..."]
    found = {r.word: r.n for r in pseudo_likelihood.word_counts(documents(spark, list(enumerate(texts)))).collect()}
    assert found == Counter(w for text in texts for w in re.findall(r"\w+", (text or "").lower()))


def test_urls_by_rule_and_list(spark):
    urls = ["http://A.org/x", "http://example.org/es/1", "https://x.com/q?z=1", "http://www.x.com/q/#a", "x.com/q", None, "http://y.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://x.com/q",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {0: ("a.org", "/x", "org/", "allow"), 1: ("example.org", "/es/1", "example.org/es/", "block"),
                   2: ("x.com", "/q", None, "block"), 3: ("www.x.com", "/q/", None, "block"), 4: ("", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("y.com", "", None, "allow")}


def test_pairs_of_terms_decide():
    # Made-up labels: only both terms together are toxic, which no sum of weights can say.
    rng = np.random.default_rng(0)
    lists = [np.flatnonzero(rng.random(2) < 0.5).astype("<i4") for _ in range(2000)]
    labels = np.array([float(len(x) == 2) for x in lists])
    model = toxicity.fit(labels, lists)
    def score(*terms):
        return model.score([model.terms[t] for t in terms])

    assert score(0, 1) > 0.5 > max(score(0), score(1), score())


def test_exactly_one_of_two_terms_decides():
    # Made-up labels: neither term tells anything by itself, and the other terms tell nothing at all.
    rng = np.random.default_rng(1)
    lists = [np.flatnonzero(rng.random(40) < 0.5).astype("<i4") for _ in range(3000)]
    labels = np.array([float((0 in x) != (1 in x)) for x in lists])
    model = toxicity.fit(labels, lists)
    right = np.mean([(model.score([model.terms[t] for t in x.tolist() if t in model.terms]) > 0.5) == y for x, y in zip(lists, labels)])
    assert {0, 1} <= set(model.terms) and right > 0.98


def test_pages_without_an_id_of_their_own_keep_their_records(spark, scratch):
    rows = [(None, "http://a", "one"), (None, "http://b", "two"), (7, "http://c", "one"), (7, "http://d", "three"), (7, "http://d", "three"), (3, None, "two")]
    spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1).write.parquet(f"{scratch}/pages.parquet")
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.page_captures(spark, scratch).collect()), key=str)
    assert got == sorted([(None, 3, "revisit", 7), (None, 3, "revisit", 3), (7, 3, "response", None), (7, 5, "response", None), (7, 5, "revisit", 7),
                          (3, 3, "response", None)], key=str)


def test_sources_of_rows_without_ids_come_near_their_targets(spark, words):
    long = [(None if i % 2 else i // 4, t, "ab"[i % 3 == 0]) for i, t in enumerate(texts(words, 400, 20))] * 2
    sizes = {s: sum(len(t.split()) for _, t, own in long if own == s) for s in "ab"}
    taken = {s: 0 for s in "ab"}
    for r in mixing.mixed(spark.createDataFrame(long, DOC)).collect():
        taken[r.source] += len(r.text.split())
    targets = mixing.fair_targets(sizes, {"a": 1, "b": 2})
    assert all(abs(taken[s] - targets[s]) <= 20 for s in "ab")


def test_a_column_named_like_the_key_survives(spark, words):
    df = documents(spark, list(enumerate(texts(words, 3, 50)))).withColumn("row", F.lit("own"))
    assert [r.row for r in simhash.one_of_each_group(df).collect()] == ["own"] * 3
