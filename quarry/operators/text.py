"""Text statistics over document columns, expressed with Spark's string functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_lines(text: Column, terminators: str = r"\r\n|\r|\n") -> Column:
    """Lines of a text; a terminator at the very end does not start another line."""
    pieces = F.split(text, terminators, -1)
    return F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of every word, words being non-empty pieces between single spaces or line ends.

    Case, punctuation and other white space stay part of a word; a carriage
    return directly before a newline belongs to the line end.
    """
    text = F.regexp_replace(F.col(col), "\r\n", "\n")
    words = df.select(F.explode(F.split(text, "[ \n]", -1)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count("*").alias("n"))


def frequency_histogram(df: DataFrame, col: str) -> DataFrame:
    """How many distinct lower-cased lines occur once, twice, and so on.

    Two aggregations: occurrences per value (combined per task before the
    shuffle), then values per occurrence count.
    """
    lines = df.select(F.explode(split_lines(F.col(col))).alias("line"))
    per_value = lines.groupBy(F.lower("line").alias("value")).agg(F.count("*").alias("occurrences"))
    return per_value.groupBy("occurrences").agg(F.count("*").alias("n_values"))
