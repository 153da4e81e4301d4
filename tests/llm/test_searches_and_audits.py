"""Decontamination, hard negatives and source divergence against brute force and SQL.

All texts and vectors here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from helpers import rows, sql_rows

from quarry.llm import decontamination, hard_negatives, jobs, source_divergence
from quarry.llm.decontamination import suffix_array

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SYLLABLES = "ka lo mi tu re sa no di fe ba é 7 ß".split()


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up(seed, n, of=SYLLABLES):
    pick = random.Random(seed)
    return "".join(pick.choice(of) + pick.choice([" ", " ", ", ", "-", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    items = [(i, made_up(i, 40, SYLLABLES + ["x"])) for i in range(8)] + [(20, "only Here"), (21, None), (22, "!?"), (23, made_up(0, 40, SYLLABLES + ["x"])), (None, made_up(5, 9, ["q"]))]
    texts = [made_up(100 + i, 200) for i in range(20)]
    texts[3] += items[2][1] + texts[4] + items[2][1].upper()
    texts[5] = items[1][1][10:90] + "other " + items[0][1] + "ONLY here"
    texts[6] = (items[7][1] + " ") * 50
    texts += [None, "", "?!", items[3][1][:30], made_up(5, 9, ["q"]), texts[6]]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, hits int, `row` string")
    return docs, spark.createDataFrame(items, "item_id long, text string"), texts, items


def brute_force(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
        hit.update(i + k for i in at for k in range(size))
        if at and item_id is not None:
            found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("item_bytes, shard_words", [(1 << 20, 2_000_000), (150, 2_000_000), (1 << 20, 64)])
def test_contamination_equals_brute_force(spark, corpus, monkeypatch, item_bytes, shard_words):
    docs, benchmark, texts, items = corpus
    if spark.sparkContext.master.startswith("local"):
        monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    found = decontamination.find_contamination(docs, benchmark, item_bytes=item_bytes).collect()
    got = {r.row.doc_id: (r.n_words, sum(h.end - h.start for h in r.hits), r.item_ids) for r in found}
    assert got == {i: brute_force(text, items) for i, text in enumerate(texts)}


def test_small_shards_find_the_same(corpus, monkeypatch):
    _, _, texts, items = corpus
    own = decontamination.BenchmarkItems([(str(i), t and t.encode()) for i, t in items])
    text = np.append(own.number(texts[3].encode()), 0)
    places, windows, *_ = own.search(text)
    naive = {(i, w) for w, first in enumerate(own.first_of_window) for i in range(len(text))
             if (text[i : i + own.width[first]].tolist() == own.words[own.start[first] : own.start[first] + own.width[first]].tolist())}
    assert set(zip(places.tolist(), windows.tolist())) == naive


def test_suffix_array_is_sorted():
    draw = np.random.default_rng(0)
    for kinds, size in ((2, 300), (3, 1000), (500, 1000), (1, 40)):
        words = draw.integers(0, kinds + 1, size)
        words[size // 2 :] = words[: size - size // 2]
        order = suffix_array(words, 30)
        assert sorted(order) == list(range(size))
        # What comes after a 0, which separates texts, has no part in the order.
        suffixes = [words[i : min(i + 30, *np.nonzero(np.append(words, 0)[i:] == 0)[0][:1] + i)].tolist() for i in order]
        assert suffixes == sorted(suffixes)


def test_longest_matches_and_removal(corpus):
    docs, benchmark, texts, items = corpus
    found = decontamination.find_contamination(docs, benchmark)
    longest = {r.item_id: r for r in decontamination.longest_matches(found).collect()}
    whole = longest["2"]
    assert (whole.length, whole.doc_id, whole.item_start) == (len(words_of(items[2][1])), 3, 0)
    assert words_of(texts[3])[whole.start : whole.start + whole.length] == words_of(items[2][1])
    assert longest["7"].doc_id == 6 and longest["7"].start == 0 and "4" not in longest
    left = decontamination.decontaminate(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(texts) if not brute_force(t, items)[1]}
    assert decontamination.decontaminate(docs.limit(0), benchmark).count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(texts)


@pytest.fixture(scope="module")
def vectors(tmp_path_factory, spark):
    draw = np.random.default_rng(4)
    made = [(i, (draw.normal(size=16) + (i % 3 == 0)).tolist(), int(draw.integers(0, 3)) if i % 5 else 0) for i in range(400)]
    made += [(400, None, 1), (401, [None] * 16, 1), (402, [float("nan")] * 16, 1), (403, [0.1] * 16, None), (450, [0.0] * 16, 1), (500, made[0][1], 0), (501, made[0][1], 1)]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(made, "vec_id long, embedding array<double>, label int").coalesce(1).write.parquet(f"{folder}/parts")
    return folder


@pytest.mark.parametrize("at_once", [8192, 3])
def test_hard_negatives_equal_sql(spark, vectors, at_once, monkeypatch, tmp_path):
    stored = spark.read.parquet(f"{vectors}/parts")
    stored.toPandas().to_parquet(f"{tmp_path}/embeddings.parquet")
    labelled = stored.selectExpr("vec_id", "embedding", "if(vec_id % 7 = 0, (label + 1) % 10, label) AS label", "'x' AS vector", "1 AS score")
    got = hard_negatives.hard_negatives(labelled, labelled.vec_id % 50 == 0, anchors_at_once=at_once)
    want = sql_rows(str(tmp_path), hard_negatives.HARD_NEGATIVES_SQL)
    assert rows(got) == want and len(want) > 50
    if at_once == 3:
        assert hard_negatives.hard_negatives(labelled.limit(0), labelled.vec_id % 50 == 0).count() == 0
        assert hard_negatives.hard_negatives(labelled, labelled.vec_id < 0).count() == 0


def test_estimates_hold_the_scores():
    draw = np.random.default_rng(9)
    for size in (3, 64, 100):
        turn, whole = hard_negatives.rotation(size, 1), draw.integers(-300, 300, (60, size))
        bits, alignments, coded, rest = hard_negatives.one_bit_codes(whole @ turn)
        stored = {"ids": np.arange(60), "bits": bits, "alignments": alignments, "coded": coded, "rest": rest}
        estimate, error = hard_negatives.Anchors(np.arange(60), np.zeros(60), whole, turn).intervals(np.arange(60), stored)
        assert (np.abs(estimate - whole @ whole.T) <= error).all()
        assert np.median(error) < 0.5 * np.median((whole**2).sum(axis=1))


def test_source_divergence_equals_sql(spark, tmp_path, monkeypatch):
    pick = random.Random(8)
    made = []
    for i in range(400):
        lang, source = pick.choice(["en", "en", "de", None]), pick.choice(["a", "a", "b", "c", "é", None, f"rare{i % 40}"])
        made.append((i, made_up(i, pick.choice([0, 5, 60]), SYLLABLES + ["Zug"] * (source == "b")), lang, source))
    made += [(900, None, "en", "none"), (901, "one", "fr", "x"), (902, "two", "fr", "y"), (903, "1 2", "fr", "z")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    docs.toPandas().to_parquet(f"{tmp_path}/documents.parquet")
    want = sql_rows(str(tmp_path), source_divergence.SOURCE_DIVERGENCE_SQL)
    assert rows(source_divergence.source_divergence(docs)) == want and len(want) > 1000
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    counts, totals = [0, 5, 10**13], [10**14 + 7, 10**14 + 7, 3 * 10**13]
    want = [1 + 10**9 * (c + 2) // (t + 2 * 3) for c, t in zip(counts, totals)]
    assert source_divergence.share(np.array(counts), np.array(totals) + 6).tolist() == want
    df = spark.createDataFrame(list(zip(counts, totals, [3] * 3)), "n long, total long, v long")
    assert [r[0] for r in df.select(source_divergence.share_sql("n", "total")).collect()] == want


def test_reports_over_the_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    assert rows(jobs.mined_negatives(spark, root)) == sql_rows(root, hard_negatives.HARD_NEGATIVES_SQL)
    assert rows(jobs.diverging_sources(spark, root)) == sql_rows(root, source_divergence.SOURCE_DIVERGENCE_SQL)
    found = jobs.contaminated_documents(spark, root).collect()
    assert all(r.contaminated == (r.n_hit > 0) == (r.n_items > 0) for r in found) and any(r.contaminated for r in found)
