"""Readers for line-oriented text.

Each reader has a ``parse_*`` form that takes a DataFrame of lines, so files,
streams and tables already holding lines share one parser, and a ``read_*``
form that loads files first. Parsing uses Spark expressions (``split``,
``substring``, ``regexp_extract``, ``try_cast``), never a Python function per
row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line: (path, line). Lines are split at ``\\n`` (and ``\\r\\n``)."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def parse_key_value(lines: DataFrame, sep: str = "\t", line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line at the first ``sep``: key before it, value after it ('' when absent)."""
    parts = F.split(F.col(line_col), re.escape(sep), 2)
    return lines.select(*keep, F.get(parts, 0).alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def parse_ragged(lines: DataFrame, sep: str = "\t", line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with no schema: every line becomes ``fields`` (array of text), empty pieces kept."""
    fields = F.split(F.col(line_col), re.escape(sep), -1)
    return lines.select(*keep, fields.alias("fields"), F.size(fields).alias("n_fields"))


def filter_arity(df: DataFrame, min_fields: int, fields_col: str = "fields") -> DataFrame:
    """Drop rows with fewer than ``min_fields`` fields."""
    return df.where(F.size(fields_col) >= min_fields)


def _typed(value: Column, data_type: T.DataType, null_token: str | None) -> Column:
    if null_token is not None:
        value = F.when(value == null_token, F.lit(None)).otherwise(value)
    if isinstance(data_type, T.StringType):
        return value
    # Empty text is null for every non-string type; bad values become null.
    value = F.when(value == "", F.lit(None)).otherwise(value)
    if isinstance(data_type, T.IntegralType):  # a cast would also take padded numbers and fractions
        value = F.when(value.rlike(r"^[+-]?[0-9]+\z"), value)
    return value.try_cast(data_type)


def parse_delimited(
    lines: DataFrame,
    schema: T.StructType | str,
    sep: str = "\t",
    null_token: str | None = None,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed rows from delimited text; values that do not cast become null.

    ``null_token`` (such as ``'null'`` in database dumps) reads as null in
    every column. Empty text is null except in string columns, where it stays
    ''. Missing trailing fields are null.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    parts = F.split(F.col(line_col), re.escape(sep), -1)
    cols = [_typed(F.get(parts, i), field.dataType, null_token).alias(field.name) for i, field in enumerate(schema.fields)]
    return lines.select(*keep, *cols)


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | str,
    sep: str = "\t",
    null_token: str | None = None,
) -> DataFrame:
    """``parse_delimited`` over text files. Spark's CSV reader is not used: it
    turns empty fields into null even in string columns."""
    lines = spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")
    return parse_delimited(lines, schema, sep, null_token)


def parse_fixed_width(lines: DataFrame, ranges: str, schema: T.StructType | str, line_col: str = "line") -> DataFrame:
    """Cut 1-based inclusive character ranges such as ``'16-19,88-92'`` into typed columns.

    A range that ends past the end of the line gives null rather than a short
    string. A malformed range specification raises ``ValueError``.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    spans = parse_ranges(ranges)
    if len(spans) != len(schema.fields):
        raise ValueError(f"{len(spans)} ranges for {len(schema.fields)} fields")
    line = F.col(line_col)
    cols = []
    for (start, end), field in zip(spans, schema.fields):
        text = F.when(F.length(line) >= end, F.substring(line, start, end - start + 1))
        cols.append(_typed(text, field.dataType, None).alias(field.name))
    return lines.select(*cols)


def parse_ranges(spec: str) -> list[tuple[int, int]]:
    """``'1-4,7'`` -> ``[(1, 4), (7, 7)]``; positions start at 1 and ranges are inclusive."""
    spans = []
    for piece in spec.split(","):
        m = re.fullmatch(r"\s*(\d+)\s*(?:-\s*(\d+)\s*)?", piece)
        if not m:
            raise ValueError(f"bad range {piece!r} in {spec!r}")
        start = int(m.group(1))
        end = int(m.group(2)) if m.group(2) else start
        if start < 1 or end < start:
            raise ValueError(f"bad range {piece!r} in {spec!r}")
        spans.append((start, end))
    return spans


def parse_regex(lines: DataFrame, pattern: str, names: list[str], line_col: str = "line", keep: tuple[str, ...] = ("line",)) -> DataFrame:
    """One column per capture group when the whole line matches ``pattern``; nulls otherwise."""
    line = F.col(line_col)
    matched = line.rlike(pattern)
    cols = [F.when(matched, F.regexp_extract(line, pattern, i + 1)).alias(name) for i, name in enumerate(names)]
    return lines.select(*keep, *cols)


def parse_nested_delimited(lines: DataFrame, schema: T.StructType | str, line_col: str = "line") -> DataFrame:
    """Read complex columns from text delimited by control characters.

    Fields are separated by ``\\x01``, collection items by ``\\x02`` and map
    keys from values by ``\\x03``; struct members are collection items. The
    layout follows the schema, so arrays, maps and structs of primitives are
    supported.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    parts = F.split(F.col(line_col), "\x01", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        text = F.get(parts, i)
        cols.append(_nested_value(text, field.dataType).alias(field.name))
    return lines.select(*cols)


def _nested_value(text: Column, data_type: T.DataType) -> Column:
    items = F.split(text, "\x02", -1)
    if isinstance(data_type, T.ArrayType):
        return F.when(text.isNull(), F.lit(None)).when(text == "", F.array().cast(data_type)).otherwise(
            F.transform(items, lambda x: _typed(x, data_type.elementType, None))
        )
    if isinstance(data_type, T.MapType):
        entries = F.transform(
            items,
            lambda x: F.struct(
                _typed(F.get(F.split(x, "\x03", 2), 0), data_type.keyType, None).alias("key"),
                _typed(F.get(F.split(x, "\x03", 2), 1), data_type.valueType, None).alias("value"),
            ),
        )
        return F.when(text.isNull(), F.lit(None)).when(text == "", F.create_map().cast(data_type)).otherwise(
            F.map_from_entries(entries)
        )
    if isinstance(data_type, T.StructType):
        return F.when(text.isNull(), F.lit(None)).otherwise(
            F.struct(*[_typed(F.get(items, j), f.dataType, None).alias(f.name) for j, f in enumerate(data_type.fields)])
        )
    return _typed(text, data_type, None)


def format_nested_delimited(df: DataFrame) -> DataFrame:
    """The inverse of ``parse_nested_delimited``: one ``line`` per row."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        dt = field.dataType
        if isinstance(dt, T.ArrayType):
            cols.append(F.array_join(F.transform(c, lambda x: x.cast("string")), "\x02"))
        elif isinstance(dt, T.MapType):
            cols.append(
                F.array_join(
                    F.transform(
                        F.map_entries(c), lambda e: F.concat(e["key"].cast("string"), F.lit("\x03"), e["value"].cast("string"))
                    ),
                    "\x02",
                )
            )
        elif isinstance(dt, T.StructType):
            cols.append(F.concat_ws("\x02", *[c[f.name].cast("string") for f in dt.fields]))
        else:
            cols.append(c.cast("string"))
    return df.select(F.concat_ws("\x01", *cols).alias("line"))


def parse_tuple_text(lines: DataFrame, schema: T.StructType | str, line_col: str = "line") -> DataFrame:
    """Read tuples written as ``(1,a,(2,b))`` into nested structs following ``schema``.

    The schema is compiled into one regular expression with a capture group
    per leaf field; a line that does not match gives null fields.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    leaves: list[tuple[list[str], T.DataType]] = []
    pattern = "^" + _tuple_pattern(schema, [], leaves) + "$"
    line = F.col(line_col)
    matched = line.rlike(pattern)
    values = [F.when(matched, _typed(F.regexp_extract(line, pattern, i + 1), dt, None)) for i, (_, dt) in enumerate(leaves)]
    leaf_iter = iter(values)
    return lines.select(*_tuple_columns(schema, leaf_iter))


def _tuple_pattern(st: T.StructType, path: list[str], leaves: list) -> str:
    pieces = []
    for f in st.fields:
        if isinstance(f.dataType, T.StructType):
            pieces.append(_tuple_pattern(f.dataType, path + [f.name], leaves))
        else:
            leaves.append((path + [f.name], f.dataType))
            pieces.append(r"\s*([^,()]*?)\s*")
    return r"\(" + ",".join(pieces) + r"\)"


def _tuple_columns(st: T.StructType, leaf_iter) -> list[Column]:
    cols = []
    for f in st.fields:
        if isinstance(f.dataType, T.StructType):
            cols.append(F.struct(*_tuple_columns(f.dataType, leaf_iter)).alias(f.name))
        else:
            cols.append(next(leaf_iter).alias(f.name))
    return cols
