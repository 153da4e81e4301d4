"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every vector is rotated at random and kept as a few one-bit codes, each of what the
codes before it left over, with its alignment to what it stands for. Popcounts of
these codes and an anchor's bit planes estimate a score; the norms of what no code
holds bound the error by Cauchy-Schwarz. Only rows whose interval can still change
an anchor's result are scored with integers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.best import NO_ID, Best
from quarry.session import scratch_path

CODES, PLANES = 4, 4
ANCHORS = 8192
PAIRS, SCORED = 1 << 20, 1 << 15
CODED = "vec_id long, label long, vector array<long>, bits binary, alignments array<double>, coded double, rest double"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

# The same search in plain SQL, over all pairs of an anchor and a row.
HARD_NEGATIVES_SQL = """
WITH usable AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
    list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT a.vec_id AS anchor_id, b.vec_id AS other_id, a.label = b.label AS same,
    list_sum(list_transform(list_zip(a.v, b.v), lambda p: p[1] * p[2]))::BIGINT AS score
  FROM usable a JOIN usable b ON a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id),
positives AS (
  SELECT anchor_id, other_id AS positive_id, score AS positive_score FROM scored WHERE same
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, other_id) <= 5)
SELECT anchor_id, positive_id, (row_number() OVER best)::INT AS rank, other_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT same AND 50 * positive_score <= 100 * score AND 100 * score <= 95 * positive_score
WINDOW best AS (PARTITION BY anchor_id, positive_id ORDER BY score DESC, other_id)
QUALIFY row_number() OVER best <= 3
"""


def rotation(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of unsigned 64-bit integers."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def one_bit_codes(rotated: np.ndarray) -> tuple[np.ndarray, ...]:
    """The codes' signs by vector and code, their alignments, and the norms of what they hold and leave."""
    rest, signs, alignments = rotated.copy(), [], []
    for _ in range(CODES):
        positive = rest > 0
        aligned = np.abs(rest).mean(axis=1)
        rest -= np.where(positive, aligned[:, None], -aligned[:, None])
        signs.append(_packed(positive))
        alignments.append(aligned)
    norm = lambda rows: np.sqrt((rows**2).sum(axis=1))
    return np.stack(signs, 1), np.stack(alignments, 1), norm(rotated - rest), norm(rest)


def score_pairs(one: np.ndarray, which: np.ndarray, other: np.ndarray, where: np.ndarray) -> np.ndarray:
    """The inner products of the rows ``which`` of one matrix with the rows ``where`` of another, a portion at a time."""
    scores = np.empty(len(which), np.int64)
    for at in range(0, len(which), SCORED):
        part = slice(at, at + SCORED)
        scores[part] = np.einsum("ij,ij->i", one[which[part]], other[where[part]])
    return scores


class Anchors:
    """Anchors with the bit planes of their rotated vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, turn: np.ndarray):
        self.ids, self.labels, self.vectors, self.size = ids, labels, vectors, len(turn)
        rotated = vectors @ turn
        self.least = rotated.min(axis=1)
        self.step = np.maximum(rotated.max(axis=1) - self.least, 1e-300) / (2**PLANES - 1)
        levels = np.rint((rotated - self.least[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = np.stack([_packed(levels >> p & 1 == 1) for p in range(PLANES)])
        self.levels = levels.sum(axis=1)
        self.norm = np.sqrt((rotated**2).sum(axis=1))
        self.lost = np.sqrt(((rotated - self.least[:, None] - levels * self.step[:, None]) ** 2).sum(axis=1))

    def intervals(self, own: np.ndarray, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """An estimate of each score of the anchors ``own`` (rows of the result), and its largest error."""
        estimate = np.zeros((len(own), len(rows["ids"])))
        for code in range(CODES):
            bits, aligned = rows["bits"][:, code], rows["alignments"][:, code]
            weighted = np.zeros(estimate.shape, np.int32)
            for p in range(PLANES):
                for word in range(bits.shape[1]):
                    weighted += np.bitwise_count(self.planes[p, own, word, None] & bits[:, word]).astype(np.int32) << p
            ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            estimate += aligned * (self.step[own, None] * (2 * weighted - self.levels[own, None]) + self.least[own, None] * (2 * ones - self.size))
        error = self.norm[own, None] * rows["rest"] + self.lost[own, None] * rows["coded"]
        return estimate, error + 1e-9 * self.norm[own, None] * (rows["rest"] + rows["coded"]) + 1e-6


def _columns(batch: pa.RecordBatch, start: int, size: int) -> dict[str, np.ndarray]:
    part = batch.slice(start, size)
    matrix = lambda name, kind: part[name].flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(part.num_rows, -1)
    bits = np.frombuffer(b"".join(part["bits"].to_pylist()), np.uint64).reshape(part.num_rows, CODES, -1)
    plain = {name: part[column].to_numpy() for name, column in (("ids", "vec_id"), ("labels", "label"), ("coded", "coded"), ("rest", "rest"))}
    return {**plain, "vectors": matrix("vector", np.int64), "alignments": matrix("alignments", np.float64), "bits": bits}


def _portions(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[dict[str, np.ndarray]]:
    size = max(1, PAIRS // len(anchors.ids))
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield _columns(batch, start, size)


def _positives(batches: Iterator[pa.RecordBatch], anchors: Anchors, k: int) -> Best:
    """Each anchor's best rows of its own label."""
    best = Best(len(anchors.ids), k)
    for rows in _portions(batches, anchors):
        for label in np.unique(rows["labels"]):
            own, same = np.nonzero(anchors.labels == label)[0], rows["labels"] == label
            part = {name: column[same] for name, column in rows.items()}
            estimate, error = anchors.intervals(own, part)
            anchor, row = np.nonzero((estimate + error >= best.scores[own, -1, None]) & (anchors.ids[own, None] != part["ids"]))
            scores = score_pairs(anchors.vectors, own[anchor], part["vectors"], row)
            best.add(own[anchor], scores, part["ids"][row])
    return best


def _negatives(batches: Iterator[pa.RecordBatch], anchors: Anchors, positive: np.ndarray, share: tuple[int, int], k: int) -> Best:
    """For each anchor and positive score, the best rows of other labels within the share of that score."""
    best, each = Best(positive.size, k), positive.shape[1]
    usable = positive >= 0  # no score is both at least and at most a smaller part of a negative one
    low, high = -(-share[0] * positive // 100), share[1] * positive // 100
    for rows in _portions(batches, anchors):
        floor = np.maximum(low, best.scores[:, -1].reshape(positive.shape))
        least = np.where(usable, floor, NO_ID).min(axis=1, initial=NO_ID)
        most = np.where(usable, high, -NO_ID).max(axis=1, initial=-NO_ID)
        estimate, error = anchors.intervals(np.arange(len(anchors.ids)), rows)
        near = (estimate + error >= least[:, None]) & (estimate - error <= most[:, None])
        anchor, row = np.nonzero(near & (anchors.labels[:, None] != rows["labels"]))
        scores = score_pairs(anchors.vectors, anchor, rows["vectors"], row)
        for place in range(each):
            fits = usable[anchor, place] & (scores >= floor[anchor, place]) & (scores <= high[anchor, place])
            best.add(anchor[fits] * each + place, scores[fits], rows["ids"][row[fits]])
    return best


def _search(coded: DataFrame, find: Callable[[Iterator[pa.RecordBatch]], Best], k: int) -> DataFrame:
    """Every task's best rows by ``slot``, merged: ``slot``, ``rank``, ``vec_id`` and ``score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in find(batches).found()], ["slot", "vec_id", "score"])

    found = coded.mapInArrow(search, "slot long, vec_id long, score long")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def encode(embeddings: DataFrame, turn: np.ndarray) -> DataFrame:
    """Rows of ``vec_id``, ``label`` and ``vector`` with their codes."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch["vector"].flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
                bits, alignments, coded, rest = one_bit_codes(vectors @ turn)
                added = [pa.array([row.tobytes() for row in bits], pa.binary()), pa.array(list(alignments), pa.list_(pa.float64())), pa.array(coded), pa.array(rest)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "bits", "alignments", "coded", "rest"])

    return embeddings.select("vec_id", "label", "vector").mapInArrow(code, CODED)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), scale: int = 256,
    anchors_at_once: int = ANCHORS, seed: int = 5,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Scores are inner
    products of whole numbers, the components times ``scale`` rounded down; they have to
    fit a long. An anchor's positives are its best rows of the same label. For each,
    the best rows of other labels follow whose score is at least and at most the
    given ``share`` of the positive's, in percent. Ties go to smaller ids.

    Rows without an id, a label or a vector, with components that are null or not
    finite, or of another length than most vectors take no part. Of rows that repeat an
    id, the one with the largest label and vector counts. All anchors meet all rows,
    ``anchors_at_once`` in each pass.
    """
    spark, folder = embeddings.sparkSession, scratch_path(embeddings.sparkSession, "negatives")
    finite = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    valid = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    valid = valid.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("own"))
    valid.groupBy("vec_id").agg(F.max("own").alias("own")).select("vec_id", "own.*").write.parquet(f"{folder}/vectors")
    valid = spark.read.parquet(f"{folder}/vectors")
    common = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    valid, turn = valid.where(F.size("vector") == common["size"]), rotation(common["size"], seed)
    encode(valid, turn).write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes")

    blocks = -(-valid.where("anchor").count() // anchors_at_once)
    for block in range(blocks):
        chosen = valid.where("anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "vector").collect()
        if chosen:
            _mine(spark, coded, Anchors(*(np.array(column, np.int64) for column in zip(*chosen)), turn), positives, negatives, share).write.parquet(f"{folder}/found/block={block}")
    return spark.read.schema(RESULT).parquet(f"{folder}/found/*") if blocks else spark.createDataFrame([], RESULT)


def _mine(spark: SparkSession, coded: DataFrame, anchors: Anchors, positives: int, negatives: int, share: tuple[int, int]) -> DataFrame:
    """The results of one block of anchors."""
    shipped = spark.sparkContext.broadcast(anchors)  # bounded by the number of anchors at once
    nearest = _search(coded, lambda batches: _positives(batches, shipped.value, positives), positives).collect()
    scores = np.full((len(anchors.ids), positives), -1)
    for row in nearest:
        scores[row.slot, row.rank - 1] = row.score
    named = [(row.slot * positives + row.rank - 1, int(anchors.ids[row.slot]), row.vec_id, row.score) for row in nearest]
    named = spark.createDataFrame(named, "slot long, anchor_id long, positive_id long, positive_score long")
    found = _search(coded, lambda batches: _negatives(batches, shipped.value, scores, share, negatives), negatives)
    return found.join(named, "slot").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
