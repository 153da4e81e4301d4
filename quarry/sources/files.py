"""File-level readers: whole files, byte offsets of lines and path selection.

Paths in results are relative to the ``root`` folder a reader was given, so
results do not depend on where the files sit.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import file_uri, scratch_path

LINES_AT_ONCE = 100_000
BATCH_BYTES = 4 << 20
# Files, and their bytes, after which a share of a file list is full.
SHARE_FILES, SHARE_BYTES = 2_000, 16 << 20


def _relative(path: Column, root: str) -> Column:
    """Strip the scheme and ``root`` from a file URI, with its escaped characters restored."""
    bare = root.rstrip("/")
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", bare)
    bare = re.sub(r"^/+", "/", bare)
    pattern = r"^([a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(bare.lstrip("/")) + "/"
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), pattern, "")


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """One (path, length, content) row per file under ``root``, empty files included.

    Spark's binary-file source reads every non-empty file as one row; the
    file listing, which Spark keeps on the driver anyway, supplies the empty
    ones.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    found = files.select(_relative(F.col("_metadata.file_path"), root).alias("path"), F.col("length"), F.col("content"))
    listed = spark.createDataFrame([(p,) for p in files.inputFiles()], "uri string").select(
        _relative(F.col("uri"), root).alias("path")
    )
    empty = listed.join(found.select("path"), "path", "left_anti").select(
        "path", F.lit(0).cast("bigint").alias("length"), F.lit(b"").cast("binary").alias("content")
    )
    return found.unionByName(empty)


def pack_small_files(files: DataFrame, out: str, n: int) -> None:
    """Pack (path, content) rows into exactly ``n`` container files (Parquet).

    Rows are spread round-robin over ``n`` partitions, so each container gets
    a similar share and every file lands in exactly one container.
    """
    files.select("path", "content").repartition(n).write.mode("errorifexists").parquet(out)


def _decoded(lines: pa.Array) -> pa.Array:
    try:
        return lines.cast(pa.string())
    except pa.ArrowInvalid:  # bytes that are not UTF-8
        return pa.array([line.decode("utf-8", errors="replace") for line in lines.to_pylist()], pa.string())


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Adjacent files of up to ``BATCH_BYTES`` together; a larger one comes alone."""
    first = size = 0
    for at, own in enumerate(pc.binary_length(batch["content"]).to_pylist()):
        if at > first and size + (own or 0) > BATCH_BYTES:
            yield batch.slice(first, at - first)
            first, size = at, 0
        size += own or 0
    yield batch.slice(first)


def _offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in (portion for batch in batches for portion in _portions(batch)):
        by_file = pc.split_pattern(files["content"], "\n")
        lines, file = by_file.flatten(), pc.list_parent_indices(by_file).to_numpy()
        if not len(lines):
            continue
        sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
        starts = np.cumsum(sizes) - sizes
        turns = file[1:] != file[:-1]
        begins, last = np.append(True, turns), np.append(turns, True)
        offsets = starts - np.maximum.accumulate(np.where(begins, starts, 0))
        # What follows the last newline is a line only if it is not empty, and it keeps a carriage return.
        returns = pc.and_(pc.ends_with(lines, "\r"), pa.array(~last))
        lines = pc.if_else(returns, pc.binary_slice(lines, 0, -1), lines)
        kept = np.flatnonzero(~last | (sizes > 1))
        for first in range(0, len(kept), LINES_AT_ONCE):
            own = kept[first : first + LINES_AT_ONCE]
            columns = [files["path"].take(pa.array(file[own])), pa.array(offsets[own]), _decoded(lines.take(pa.array(own)))]
            yield pa.RecordBatch.from_arrays(columns, ["path", "offset", "line"])


def lines_with_offsets(files: DataFrame) -> DataFrame:
    """Each line of each (path, content) file with the byte offset where it starts.

    A file is handled whole by one task, in order; a ``\\r`` before ``\\n`` is
    not part of the line, and a final newline does not start another line.
    Work stays inside the task that read the file: no shuffle.
    """
    return files.select("path", "content").mapInArrow(_offsets, "path string, offset bigint, line string")


def _is_folder(uri: str) -> bool:
    try:
        filesystem, inner = fs.FileSystem.from_uri(uri)
        return filesystem.get_file_info(inner).type == fs.FileType.Directory
    except (pa.ArrowInvalid, OSError):
        return False


def _is_hidden(name: str) -> bool:
    """Names that Spark's readers pass over."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def _list_shares(base: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walks folders below ``base`` and deals their files into shares of limited size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(base)
        root = root.rstrip("/")
        share, size = [], 0
        folders = [name for batch in batches for name in batch["folder"].to_pylist()]
        while folders:
            for found in filesystem.get_file_info(fs.FileSelector(f"{root}/{folders.pop()}".rstrip("/"))):
                if _is_hidden(found.base_name):
                    continue
                name = found.path[len(root) + 1 :]
                if found.type == fs.FileType.Directory:
                    folders.append(name)
                elif found.size:
                    share.append(name)
                    size += found.size
                if len(share) >= SHARE_FILES or size >= SHARE_BYTES:
                    yield pa.RecordBatch.from_pydict({"paths": [share]})
                    share, size = [], 0
        if share:
            yield pa.RecordBatch.from_pydict({"paths": [share]})

    return run


def read_lines_with_offsets(spark: SparkSession, root: str) -> DataFrame:
    """``lines_with_offsets`` over the files under ``root`` (relative paths).

    There may be millions of small files. A task lists them, their list is stored in
    shares, and each task opens the files of its shares; lines are not shuffled. Globs and
    file systems that Arrow can't open are read by Spark's binary-file source, a few files a task.
    """
    base = file_uri(root)
    if not _is_folder(base):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        return lines_with_offsets(files.select(_relative(F.col("_metadata.file_path"), root).alias("path"), "content"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = fs.FileSystem.from_uri(base)
        together = lambda: pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(held, pa.binary())], ["path", "content"])
        paths, held, size = [], [], 0
        for path in (path for batch in batches for path in batch["paths"].flatten().to_pylist()):
            with filesystem.open_input_stream(f"{inner.rstrip('/')}/{path}", compression=None) as file:
                content = file.read()
            if held and size + len(content) > BATCH_BYTES:
                yield together()
                paths, held, size = [], [], 0
            paths.append(path)
            held.append(content)
            size += len(content)
        if held:
            yield together()

    listed = scratch_path(spark, "file-list")
    top = spark.createDataFrame([("",)], "folder string").coalesce(1)
    # A file for each share, so that they can be dealt to tasks as they are read.
    top.mapInArrow(_list_shares(base), "paths array<string>").write.option("maxRecordsPerFile", 1).parquet(listed)
    shares = spark.read.schema("paths array<string>").parquet(listed)
    return shares.mapInArrow(lambda batches: _offsets(contents(batches)), "path string, offset bigint, line string")


def read_glob(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Lines of the files whose path under ``root`` matches a glob.

    ``*`` matches within one path segment, ``?`` one character, ``[a-b]`` a
    range, ``[^a]`` a negation and ``{x,y}`` alternatives. Only matching files
    are listed and opened.
    """
    try:
        lines = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{pattern}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "path string, line string")
        raise
    found = lines.select(_relative(F.col("_metadata.file_path"), root).alias("path"), F.col("value").alias("line"))
    return found.where(F.col("path").rlike(glob_regex(pattern)))  # a glob that matches a folder lists its files too


def glob_regex(pattern: str) -> str:
    """A regular expression for whole paths that match a glob."""
    depth, out = 0, ""
    for part in re.findall(r"\[[^\]]*\]|.", pattern, re.S):
        depth += (part == "{") - (part == "}")
        known = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")"} | ({",": "|"} if depth else {})
        out += known.get(part, part if len(part) > 1 else re.escape(part))
    return f"^{out}$"


def read_path_regex(spark: SparkSession, root: str, regex: str, include: bool = True) -> DataFrame:
    """Lines of the files whose whole relative path matches ``regex`` (or, without
    ``include``, does not). The filter on the file path prunes files before they are read."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    rel = _relative(F.col("_metadata.file_path"), root)
    matched = F.coalesce(rel.rlike(f"^(?:{regex})$"), F.lit(False))
    return lines.where(matched if include else ~matched).select(rel.alias("path"), F.col("value").alias("line"))


def read_date_range(spark: SparkSession, root: str, prefix: str, start: datetime.date, end: datetime.date) -> DataFrame:
    """Lines of the files under ``prefix/YYYY-MM-DD/`` with a date in ``[start, end]``.

    The dates are spelled out in the glob, so only files in the range are
    listed and opened.
    """
    days = [(start + datetime.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
    if not days:
        return spark.createDataFrame([], "path string, date date, line string")
    lines = read_glob(spark, root, f"{prefix}/{{{','.join(days)}}}/*")
    date_text = F.regexp_extract("path", r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2)
    return lines.select("path", F.try_to_date(F.nullif(date_text, F.lit("")), "yyyy-MM-dd").alias("date"), "line").where(
        F.col("date").isNotNull()
    )
