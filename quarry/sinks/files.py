"""Writers for text and container files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delimited_lines(df: DataFrame, sep: str = "\t", null_text: str = "") -> DataFrame:
    """Render every row as one ``line`` of text fields joined by ``sep``."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    return df.select(F.concat_ws(sep, *cols).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write ``df`` as delimited text, tab-separated by default."""
    writer = delimited_lines(df, sep).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_text(lines: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists") -> None:
    """Write a one-column DataFrame of lines as text, optionally compressed.

    ``compression`` is one of Spark's text codecs: gzip, bzip2, deflate,
    snappy, lz4 or zstd; the file suffix names the codec.
    """
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
