"""How far the sources of each language differ in the words they use.

The counts of a source's words are the leaves of a segment tree over the
language's terms. Subtrees with the same counts are one node, whichever source
or place they belong to. Two trees are compared from their roots down: pairs of
nodes that meet again are counted, not followed again, so that each pair of
counts is priced once. Terms are ordered by frequency; rare ones, of which most
sources have none, then share nearly all their nodes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.plain_words import byte_rows, word_bytes, word_lists
from quarry.session import scratch_path

LETTERS = word_bytes(digits=False)
HELD_TERMS = 500_000
TREE_TERMS, TREE_SOURCES = 1 << 13, 32
SCALE, SMOOTHING = 10**9, 2
COUNTS = "lang string, source string, term string, n long, texts long"
COUNT_SCHEMA = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("texts", pa.int64())])
PRICED = "lang string, source string, item string, value long"

# The same report in plain SQL, with every pair of sources compared term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
vocabulary AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, coalesce(sum(n), 0) AS total FROM sources LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT lang, source, term, coalesce(c.n, 0) AS n,
    1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (t.total + 2 * v) AS p,
    1 + (1000000000::HUGEINT * (k.n + 2)) // (vocabulary.total + 2 * v) AS q
  FROM totals t JOIN kept k USING (lang) JOIN vocabulary USING (lang) LEFT JOIN counts c USING (lang, source, term)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
  ) d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each language and source, and in how many texts.

    The empty term stands for the source itself: it occurs never, in all texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = {}
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (number, texts) in groups.items():
                terms = pa.array(list(number), pa.binary()).cast(pa.string())
                names = [pa.array([name], pa.binary()).cast(pa.string()).take(pa.array(np.zeros(len(terms), np.int32))) for name in (lang, source)]
                columns = [pa.array(list(number.values()), pa.int64()), pa.array([texts[term] for term in number], pa.int64())]
                yield pa.RecordBatch.from_arrays([*names, terms, *columns], schema=COUNT_SCHEMA)
            groups.clear()

        for lang, source, text in byte_rows(batches):
            number, texts = groups.setdefault((lang, source), (Counter({b"": 0}), Counter()))
            before, distinct = len(number), {b""}
            for words in word_lists(text, LETTERS):
                number.update(words)
                distinct.update(words)
            texts.update(distinct)
            held += len(number) - before
            if held >= HELD_TERMS:
                yield from counted()
                held = 0
        yield from counted()

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return docs.select(text("lang"), text("source"), text("text")).mapInArrow(count, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts")
    )


class CountTrees:
    """Segment trees over rows of counts (each as long as a power of two) with shared nodes.

    A level's nodes are pairs of nodes of the level below; the lowest nodes are counts.
    """

    def __init__(self, counts: np.ndarray):
        self.counts, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.levels: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            pairs, found = np.unique(nodes[:, ::2] << 32 | nodes[:, 1::2], return_inverse=True)
            self.levels.append(np.stack([pairs >> 32, pairs & 0xFFFFFFFF]))
            nodes = found.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def compare(self, one: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each of the other trees (by its number in ``others``): the counts that
        stand at the same places in both trees, and at how many places."""
        tree, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for left_right in reversed(self.levels):
            tree, times = np.tile(tree, 2), np.tile(times, 2)
            a, b = left_right[:, a].ravel(), left_right[:, b].ravel()
            order = np.lexsort((b, a, tree))
            tree, a, b, times = tree[order], a[order], b[order], times[order]
            first = np.ones(len(tree), bool)
            first[1:] = (tree[1:] != tree[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            times = np.add.reduceat(times, np.nonzero(first)[0])
            tree, a, b = tree[first], a[first], b[first]
        return tree, self.counts[a], self.counts[b], times


def share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Smoothed shares of ``total`` in billionths, plus one; exact for counts of any size."""
    if len(counts) and counts.max() >= 2**62 // SCALE:
        return np.array([1 + SCALE * (c + SMOOTHING) // t for c, t in zip(counts.tolist(), total.tolist())], np.int64)
    return 1 + SCALE * (counts + SMOOTHING) // total


def share_sql(n: str, total: str) -> Column:
    """As ``share``, of a language with ``v`` terms."""
    of = lambda scale: f"1 + {scale} * ({n} + {SMOOTHING}) div ({total} + {SMOOTHING} * v)"
    return F.expr(f"if({n} < {2**62 // SCALE}, {of(f'{SCALE}L')}, {of(f'cast({SCALE} as decimal(38, 0))')})")


def _compare_sources(group: pa.Table) -> pa.Table:
    """The part of each pair's divergence that one block of terms gives, from two blocks of sources.

    Rows without a ``place`` name the sources, their totals and the block's number of terms.
    """
    columns = {name: group[name].to_numpy() for name in ("place", "n", "total", "terms", "side", "number")}
    names = np.isnan(columns["place"]) if columns["place"].dtype.kind == "f" else np.zeros(group.num_rows, bool)
    sources = group.filter(pa.array(names))
    own = {name: column[names] for name, column in columns.items()}
    order = np.argsort(own["number"])
    place_of = lambda numbers: np.searchsorted(own["number"][order], numbers)
    size = int(own["terms"][0])
    counts = np.zeros((len(order), 1 << max(size - 1, 0).bit_length()), np.int64)
    counts[:, size:] = -1  # no term
    filled = ~names
    counts[place_of(columns["number"][filled]), columns["place"][filled].astype(np.int64)] = columns["n"][filled]
    trees, side, total = CountTrees(counts), own["side"][order], own["total"][order]
    labels = np.array(sources["source"].to_pylist(), object)[order]
    one, other, value = [], [], []
    for i in range(len(order)):
        others = np.nonzero((side != side[i]) if side.min() != side.max() else np.arange(len(order)) > i)[0]
        if (side[i] != side.min()) or not len(others):
            continue
        tree, a, b, times = trees.compare(i, others)
        real = a >= 0
        tree, a, b, times = tree[real], a[real], b[real], times[real]
        p, q = share(a, np.full(len(a), total[i])), share(b, total[others][tree])
        # Sums stay under 2^53, where floats are exact: shares add up to two billion and the number of terms.
        sums = np.bincount(tree, (p - q) * (p - q) // (p + q) * times, len(others)).astype(np.int64)
        one.extend([labels[i]] * len(others))
        other.extend(labels[others])
        value.append(sums)
    value = np.concatenate(value) if value else np.zeros(0, np.int64)
    lang = [group["lang"][0].as_py()] * (2 * len(value))
    return pa.table({"lang": pa.array(lang, pa.string()), "source": pa.array(one + other, pa.string()), "item": pa.array(other + one, pa.string()), "value": np.tile(value, 2)})


def source_divergence(docs: DataFrame, min_texts: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language keeps the terms that at least ``min_texts`` of its texts hold. As
    part ``pair``, each source is compared with every other one of its language;
    as part ``term``, its ``top`` terms that are more frequent than in the whole
    language are told. Values are triangular discriminations of smoothed shares in
    billionths, the largest first, ties by name. Null texts, languages and sources
    count as empty; a source without terms is compared like any other. An empty
    table gives an empty result.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "divergence")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(count_terms(docs), "counts")
    terms = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("texts").alias("texts")).where(F.col("texts") >= min_texts)
    terms = stored(terms.drop("texts"), "kept")
    found = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n_lang").alias("total_lang"))
    sources = counts.where("term = ''").select("lang", "source")
    langs = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(found, "lang", "left").select(
        "lang", F.coalesce("v", F.lit(0)).alias("v"), F.coalesce("total_lang", F.lit(0)).alias("total_lang"),
        F.expr(f"greatest(1, ceil(v / {TREE_TERMS}))").cast("long").alias("blocks"), F.ceil(F.col("sources") / TREE_SOURCES).alias("sides"),
    )
    langs = stored(langs, "langs")

    # Every term's block and its place there.
    blocked = terms.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    frequent_first = Window.partitionBy("lang", "block").orderBy(F.desc("n_lang"), "term")
    placed = blocked.select("lang", "term", share_sql("n_lang", "total_lang").alias("q"), "block", (F.row_number().over(frequent_first) - 1).alias("place"))
    own = stored(counts.join(placed, ["lang", "term"]).select("lang", "source", "term", "n", "q", "block", "place"), "own")
    totals = own.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    numbered = sources.join(totals, ["lang", "source"], "left").join(langs, "lang").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("n_source"), "v", "blocks", "sides",
        F.pmod(F.xxhash64("source"), "sides").alias("side"), F.monotonically_increasing_id().alias("number"),
    )
    sources = stored(numbered, "sources")

    shares = own.join(sources.select("lang", "source", "n_source", "v"), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share_sql("n", "n_source").alias("p"), "q"
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = F.expr("(p - q) * (p - q) div (p + q)").alias("value")
    telling = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", apart)
    telling = telling.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)

    # Each task compares two blocks of sources over one block of terms.
    partners = F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("partner")
    sides = sources.select("lang", "source", "number", "side", F.expr(f"n_source + {SMOOTHING} * v").alias("total"), "blocks", partners)
    sizes = placed.groupBy("lang", "block").agg(F.count("*").alias("terms"))
    names = sides.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(sizes, ["lang", "block"], "left")
    common = [F.least("side", "partner").alias("low"), F.greatest("side", "partner").alias("high"), "lang", "block", "side", "number"]
    names = names.select(*common, "source", "total", F.coalesce("terms", F.lit(0)).alias("terms"), F.lit(None).cast("int").alias("place"), F.lit(0).cast("long").alias("n"))
    leaves = own.join(sides, ["lang", "source"]).select(
        *common, F.lit(None).cast("string").alias("source"), F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("terms"), "place", "n"
    )
    priced = names.unionByName(leaves).groupBy("lang", "block", "low", "high").applyInArrow(_compare_sources, PRICED)
    pairs = priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return pairs.unionByName(telling)
