"""Tar archives of text files, unpacked as streams.

Neither an archive nor a member needs to fit in memory, and no line leaves the
task that unpacks it.
"""

from __future__ import annotations

import gzip
import tarfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from quarry.session import cut_lineage
from quarry.sources.compressed import DamagedFile, codec_of, for_each_file, line_batches, new_file, unpack

LINES = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def _lines(raw) -> Iterator[tuple[str, int, list[str]]]:
    """The lines of each file in an open archive: its name, the first line's number and the lines."""
    try:
        with tarfile.open(fileobj=raw, mode="r|*") as archive:
            for member in archive:
                if member.isfile():
                    for first, lines in line_batches(unpack(archive.extractfile(member), codec_of(member.name))):
                        yield member.name, first, lines
    except (tarfile.TarError, EOFError) as error:
        raise DamagedFile(str(error)) from error


def ingest_archives(work_list: DataFrame, out: str, per_task: int = 2) -> DataFrame:
    """Unpack archives of text files into one gzip text file per archive; returns the lines.

    ``work_list`` holds ``archive``, a name for the results, and ``location``, the
    archive's URI. It is spread over tasks, ``per_task`` archives each. Archives may be
    packed with gzip, bzip2 or xz, or not at all, and each member as its own suffix says.

    The file ``<out>/<archive>.gz`` has all lines in the order of members; an archive
    without lines gets an empty one. A repeated load replaces it. The result has
    ``archive``, ``member``, ``line_no`` (from 0 in each member) and ``line``, and is
    stored once, so that archives are read a single time. A damaged archive stops the job.
    """

    def load(archive: str, filesystem: fs.FileSystem, inner: str) -> Iterator[tuple]:
        with (
            filesystem.open_input_stream(inner, compression=None) as raw,
            new_file(out, f"{archive}.gz") as new,
            gzip.GzipFile(filename="", fileobj=new, mode="wb", mtime=0) as text,
        ):
            for member, first, lines in _lines(raw):
                text.write("".join(f"{line}\n" for line in lines).encode())
                yield [archive] * len(lines), [member] * len(lines), range(first, first + len(lines)), lines

    files = work_list.withColumnRenamed("archive", "path")
    return cut_lineage(for_each_file(files, per_task, load, LINES, "archive string, member string, line_no long, line string"))
