"""Nearest vectors by inner product, found along shifted Hilbert curves.

Vectors are projected several times at random, shifted and ordered along a
Hilbert curve. In each ordering a query meets the vectors of its own cell and the
two beside it; their inner products are computed exactly and the best of all orderings
merge. How large a cell is, is measured, not guessed: the true neighbours of a
few queries show how far apart neighbours lie in the closest ordering.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.best import Best
from quarry.llm.hilbert import hilbert_keys
from quarry.operators.ordering import SortKey, sorted_with_position
from quarry.session import scratch_path

ORDERINGS, AXES, BITS = 8, 8, 7
SMALLEST_CELL, HELD_QUERIES, PAIRS = 2048, 4096, 1 << 22
TRIAL_QUERIES, RECALL = 128, 0.96
FOUND = "query_id long, vec_id long, score double"
FOUND_SCHEMA = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vector: str) -> Column:
    """Not null or zero, and without null or non-finite components."""
    return F.expr(
        f"{vector} is not null and forall({vector}, x -> x is not null and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0)"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Queries:
    """Queries that candidates stream past, with the ``k`` nearest met so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best = Best(len(ids), k, np.float64)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        size = max(1, PAIRS // len(self.ids))
        for start in range(0, len(ids), size):
            part = vectors[start : start + size]
            rough = self.vectors @ part.T
            least = self.best.scores[:, -1]
            if part.shape[0] > self.k + 1:  # one of the nearest may be the query itself
                least = np.maximum(least, np.partition(rough, -self.k - 1, axis=1)[:, -self.k - 1])
            query, row = np.nonzero(rough >= (least - 1e-9 * (1 + np.abs(rough).max(axis=1)))[:, None])
            other = self.ids[query] != ids[start + row]
            query, row = query[other], row[other]
            exact = (part[row] * self.vectors[query]).sum(axis=1)  # rounds alike wherever a vector lies
            self.best.add(query, exact, ids[start + row])

    def found(self) -> pa.RecordBatch:
        query, ids, scores = self.best.found()
        return pa.RecordBatch.from_arrays([pa.array(column) for column in (self.ids[query], ids, scores)], schema=FOUND_SCHEMA)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_nearest(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a bounded set of queries, by comparing them with all vectors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Queries(query_ids, queries, k)
        for batch in batches:
            if batch.num_rows:
                own.meet(batch.column(0).to_numpy(), _matrix(batch.column(1)))
        yield own.found()

    return _ranked(vectors.select("vec_id", "vector").mapInArrow(compare, FOUND), k)


def nearest(embeddings: DataFrame, is_query: Column, k: int, recall: float = RECALL, seed: int = 11) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest other rows found.

    ``embeddings`` has ``vec_id`` and ``embedding``. Rows that are not usable, or
    whose length is not the most common one, take no part. ``recall`` is the share
    of true neighbours that the cells are made to hold, as measured on at most
    about ``TRIAL_QUERIES`` queries; it sets how many rows a query meets. Rows that
    repeat a ``vec_id`` are never neighbours of each other, and count once as neighbours
    of another row if their vectors are equal.
    """
    spark = embeddings.sparkSession
    folder = scratch_path(spark, "vectors")
    valid = embeddings.where(usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    valid.write.parquet(f"{folder}/vectors")
    valid = spark.read.parquet(f"{folder}/vectors")
    common = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["size"]
    valid = valid.where(F.size("vector") == size)
    longest, n_queries, n_rows = valid.agg(
        F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))")), F.count_if("is_query"), F.count("*")
    ).first()

    # A further component gives all vectors one length, so that a large inner product means a small distance.
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.normal(size=(size + 1, size + 1)))[0][:, :AXES] for _ in range(ORDERINGS)]
    shifts = random.uniform(0, 0.5, (ORDERINGS, turns[0].shape[1]))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, points = batch.column(0).to_numpy(), _matrix(batch.column(1)) / longest
            lengths = np.sqrt((points**2).sum(axis=1, keepdims=True))
            asking = batch.column(2).to_numpy(zero_copy_only=False)
            points = np.hstack([points, np.sqrt(np.maximum(0, 1 - lengths**2))])
            as_query = np.hstack([points[asking, :-1] / lengths[asking], np.zeros((asking.sum(), 1))])
            for ordering, (turn, shift) in enumerate(zip(turns, shifts)):
                for own, rows, role in ((ids, points, False), (ids[asking], as_query, True)):
                    cells = np.floor((rows @ turn + 1 + shift) / 2.5 * (1 << BITS)).clip(0, (1 << BITS) - 1)
                    n = len(own)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own), pa.array(np.full(n, ordering, np.int32)), pa.array(hilbert_keys(cells, BITS)), pa.array(np.full(n, role))],
                        ["vec_id", "ordering", "key", "role"],
                    )

    keys = valid.select("vec_id", "vector", "is_query").mapInArrow(keyed, "vec_id long, ordering int, key long, role boolean")
    sorted_with_position(keys, [SortKey(c) for c in ("ordering", "key", "vec_id", "role")], "place").drop("key").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    trial = valid.where("is_query").where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= (1 << 30) * TRIAL_QUERIES / max(n_queries, 1)).limit(2 * TRIAL_QUERIES)
    trial = trial.select("vec_id", "vector").collect()
    size = SMALLEST_CELL
    if trial:
        true = exact_nearest(valid, np.array([r.vec_id for r in trial]), np.array([r.vector for r in trial]), k)
        of_query = places.where("role").select(F.col("vec_id").alias("query_id"), "ordering", F.col("place").alias("from"))
        apart = true.join(of_query, "query_id").join(places.where("not role"), ["vec_id", "ordering"])
        apart = apart.groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("place") - F.col("from"))).alias("apart"))
        size = max(size, int(apart.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0) + 1)

    # A query meets three cells in each ordering. Queries of a cell are dealt over groups that fit in memory.
    groups = -(-3 * size * n_queries // (n_rows * HELD_QUERIES)) or 1
    cell = F.floor(F.col("place") / size)
    around = F.when(F.col("role"), F.sequence(cell - 1, cell + 1)).otherwise(F.array(cell))
    met = places.select("vec_id", "role", F.explode(around).alias("cell")).distinct()
    met = met.groupBy("vec_id", "role").agg(F.collect_list("cell").alias("cells"))
    own_group = F.when(F.col("role"), F.array(F.pmod(F.xxhash64("vec_id"), F.lit(groups)))).otherwise(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    dealt = valid.join(met, "vec_id").select(F.explode("cells").alias("cell"), "role", "vec_id", "vector").withColumn("group", F.explode(own_group))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, asked, queries = None, [], None
        for batch in batches:
            keys = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("cell", "group", "role")])
            turns = np.nonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))[0] + 1
            for start, end in zip([0, *turns], [*turns, batch.num_rows]):
                if start == end:
                    continue
                ids, vectors = batch["vec_id"][start:end].to_numpy(), _matrix(batch["vector"][start:end])
                if place != tuple(keys[:2, start]):
                    if queries:
                        yield queries.found()
                    place, asked, queries = tuple(keys[:2, start]), [], None
                if keys[2, start]:
                    asked.append((ids, vectors))
                elif asked or queries:
                    queries = queries or Queries(*(np.concatenate(column) for column in zip(*asked)), k)
                    asked = []
                    queries.meet(ids, vectors)
        if queries:
            yield queries.found()

    found = dealt.repartition("cell", "group").sortWithinPartitions("cell", "group", F.desc("role")).mapInArrow(search, FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
