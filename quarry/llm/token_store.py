"""A store of token ids on disk: entropy-coded blocks in document order.

The ids of a corpus are counted once; one Huffman code for the whole store
follows from the counts. Documents are laid out in ascending order of their id,
in files that hold adjacent ranges. A file's rows are blocks of whole documents
that can be read alone. The store's folder holds three Parquet datasets:
``blocks``, ``code`` (the length of each id's code) and ``files`` (the number of
ids before each file).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import PORTION, batched, rows
from quarry.llm.huffman import HuffmanCode, code_lengths
from quarry.llm.words import word_ids
from quarry.session import scratch_path

BLOCK_IDS = 1 << 18
IDS = "doc_id long, ids binary"
BLOCKS = "file int, block int, start long, count long, doc_ids array<long>, lengths array<long>, bits binary, checkpoints binary"
BLOCK_SCHEMA = pa.schema(
    [("file", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("count", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("bits", pa.binary()), ("checkpoints", pa.binary())]
)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ids of its whole text and ``end_id``, as little-endian
    unsigned 16-bit integers. A null text counts as empty."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(shipped.value)
        schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
        ids = lambda text: np.append(np.frombuffer(encoder.of_text(text), "<u4"), end_id).astype("<u2").tobytes()
        yield from batched(((doc_id, ids(text)) for doc_id, text in rows(batches)), schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, IDS)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in this task."""
    total = np.zeros(0, np.int64)
    parts = (b"".join(batch.column(0)[at : at + PORTION].to_pylist()) for batch in batches for at in range(0, batch.num_rows, PORTION))
    for ids in parts:
        found = np.frombuffer(ids, "<u2")
        if found.size:
            size = max(len(total), int(found.max()) + 1)
            total = np.pad(total, (0, size - len(total))) + np.bincount(found, minlength=size)
    present = np.nonzero(total)[0]
    yield pa.RecordBatch.from_arrays([pa.array(present, pa.int64()), pa.array(total[present], pa.int64())], ["id", "n"])


def write_token_store(encoded: DataFrame, path: str) -> None:
    """Write ``doc_id`` and ``ids`` (unsigned 16-bit integers) as a store at a new path.

    Rows without a ``doc_id`` come first; rows that repeat one lie side by side.
    An empty table gives a store without blocks.
    """
    spark = encoded.sparkSession
    staged = scratch_path(spark, "encoded-ids")
    encoded.select("doc_id", "ids").write.option("compression", "zstd").parquet(staged)
    ids = spark.read.parquet(staged)
    # One row for each id of the vocabulary reaches the driver.
    counts = ids.select("ids").mapInArrow(_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    known = [(int(i), int(length)) for i, length in zip(counts["id"], lengths)]
    spark.createDataFrame(known, "id long, length int").coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(known)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = HuffmanCode(*(np.array(x, np.int64) for x in zip(*code.value)))
        file, block, start = TaskContext.get().partitionId(), 0, 0

        def blocks() -> Iterator[tuple]:
            nonlocal block, start
            doc_ids, parts, count = [], [], 0

            def closed() -> tuple:
                bits, checkpoints = own.encode(np.concatenate(parts))
                return file, block, start, count, doc_ids, [len(p) for p in parts], bits, checkpoints

            for doc_id, ids in rows(batches):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids, "<u2"))
                count += len(parts[-1])
                if count >= BLOCK_IDS:
                    yield closed()
                    block, start = block + 1, start + count
                    doc_ids, parts, count = [], [], 0
            if doc_ids:
                yield closed()

        for row in blocks():
            yield from batched([row], BLOCK_SCHEMA)

    if known:
        blocks = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, BLOCKS)
    else:
        blocks = spark.createDataFrame([], BLOCKS)
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    # One row for each file reaches the driver.
    files = spark.read.parquet(f"{path}/blocks").groupBy("file").agg(F.sum("count").alias("n")).orderBy("file").collect()
    before, starts = 0, []
    for row in files:
        starts.append((row.file, before))
        before += row.n
    spark.createDataFrame(starts, "file int, before long").coalesce(1).write.parquet(f"{path}/files")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    code = spark.sparkContext.broadcast([tuple(r) for r in spark.read.parquet(f"{path}/code").collect()])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        own = HuffmanCode(*(np.array(x, np.int64) for x in zip(*code.value))) if code.value else None

        def documents() -> Iterator[tuple]:
            for batch in batches:
                for i in range(batch.num_rows):
                    start, count, doc_ids, lengths, bits, checkpoints = (c[i].as_py() for c in batch.columns)
                    ids = own.decode(bits, checkpoints, count).astype("<u4").tobytes()
                    at = 0
                    for doc_id, length in zip(doc_ids, lengths):
                        yield doc_id, start + at, length, ids[4 * at : 4 * (at + length)]
                        at += length

        yield from batched(documents(), schema)

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/files"), "file")
    located = blocks.select((F.col("start") + F.col("before")).alias("start"), "count", "doc_ids", "lengths", "bits", "checkpoints")
    return located.mapInArrow(unpack, DOCUMENTS)


def stored_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode a corpus into a new store under the shared scratch folder and read it back."""
    path = scratch_path(docs.sparkSession, "token-store")
    write_token_store(encode_documents(docs, tokenizer_json, end_id), path)
    return read_token_store(docs.sparkSession, path)
