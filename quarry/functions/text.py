"""Scalar text functions built from Spark's own expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_control(col: Column) -> Column:
    """Remove every character up to U+0020 (spaces, tabs, control characters) from both ends.

    Spark's ``trim`` removes only spaces, so a name padded with tabs or a
    trailing carriage return needs this wider rule.
    """
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def strip_chars(col: Column, chars: str | None = None) -> Column:
    """Remove white space, or else any of ``chars``, from both ends; null stays null.

    ``strip_chars('banana', 'ab')`` is ``'nan'``.
    """
    if chars is None:
        return F.regexp_replace(col, r"^\s+|\s+$", "")
    if chars == "":
        return col
    cls = "[" + "".join(re.escape(c) if c not in "-]^\\" else "\\" + c for c in chars) + "]"
    return F.regexp_replace(col, rf"^{cls}+|{cls}+$", "")


def utf8_length(col: Column) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(col)


def code_point_count(col: Column) -> Column:
    """Number of Unicode code points; a character outside the basic plane counts once."""
    return F.char_length(col)


def utf8_byte_position(col: Column, needle: str) -> Column:
    """0-based byte offset of the first ``needle`` in the text, -1 if absent, null for null text."""
    if needle == "":
        return F.when(col.isNotNull(), F.lit(0).cast("bigint"))
    pos = F.instr(col, needle)
    prefix = F.substring(col, F.lit(1), pos - 1)
    return F.when(col.isNull(), F.lit(None).cast("bigint")).when(pos == 0, F.lit(-1).cast("bigint")).otherwise(
        F.octet_length(prefix).cast("bigint")
    )
