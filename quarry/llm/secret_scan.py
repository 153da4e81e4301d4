"""Secrets in texts, with Spark SQL functions only.

Known shapes are found by pattern: an assignment to a telling name, a cloud
access key and a long hexadecimal string. Other random-looking strings are found
by the Shannon entropy of a sliding window. Its sum over character counts is
carried along: each step adds the character that enters and takes off the one
that leaves. Strings made of whole words and numbers, as in paths and names, are
on an allow-list, unless they go from letters to digits, or from a letter to one
that rarely follows it in words, as often as random strings do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (kind, pattern, characters that a match must have, group that must have them)
KNOWN = [
    ("assign", r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 6, 2),
    ("access", r"AKIA[A-Z0-9]+", 20, 0),
    ("hex", r"[0-9a-f]{24,}", 24, 0),
]
WINDOW = 20
# Characters by which a long string is worked through.
PART = 200
# Character class, its strings, and the entropy in bits that a window of a random string reaches.
RANDOM = [
    ("random_hex", rf"(?<![A-Za-z0-9])(?:[0-9A-F]{{{WINDOW},}}|[0-9a-f]{{{WINDOW},}})(?![A-Za-z0-9])", 3.0),
    ("random_text", rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}", 3.7),
]
ALLOWED = r"^[+/_=-]*[a-z]?(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[A-Za-z](?![A-Za-z0-9]))[+/_=-]*+)++$"
# Letters, each with those that rarely or never follow it in words of European languages.
UNLIKELY = (
    "aq bdfgjkmnpqtvwxz cbfgjmnpqvwx djkpqx ej fbdhjkmnpqvwxz gcdfjkmpqvwxz hcfgjkpqvxz ihiwy jbcdfghjlmnpqrstvwxyz kbcdfgjkmpqtvwxz lhjqrxz mdghjkqrtvwxz "
    "nqx ojq pbcdfgjkmnvwxz qabcdefghijklmnopqstvwxyz rjqx sjvx tgjkqvx uhjquwy vbcdfghjklmnpqrstuvxyz wcfgjkmpqtuvz xbdfghjklmnoqrsuvwxz yghjkqvxy zbcdfghjklmnpqrstuvwx"
).split()
ODD_STEP = "|".join(
    [rf"[{one[0]}{one[0].upper()}](?=[{one[1:]}])|{one[0].upper()}(?=[{one[1:].upper()}])" for one in UNLIKELY]
    + ["[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"]
)
# Words and numbers have at most one odd step in so many characters.
STEADY = 5
# Random strings in one case have fewer characters to choose from, so their windows reach less.
ONE_CASE, ONE_CASE_BITS = r"^(?:[a-z0-9]*[g-z][a-z0-9]*|[A-Z0-9]*[G-Z][A-Z0-9]*)$", 3.4
SPAN = "array<struct<start: int, rank: int, kind: string, end: int>>"
MASK = "[SECRET]"


def _spans(text: Column, rank: int, kind: str, pattern: str, keep) -> Column:
    """Where the pattern's matches lie, left to right; ``keep`` takes the match and its number.

    The text between the matches gives their places.
    """
    regex = F.lit(pattern)
    matches, between = F.regexp_extract_all(text, regex, F.lit(0)), F.split(text, pattern, -1)

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.element_at(between_, i))
        match = F.element_at(matches_, i)
        end = start + F.length(match)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep(match, i), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    matches_, between_ = F.col(f"{kind}_matches"), F.col(f"{kind}_between")
    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    found = F.aggregate(F.sequence(F.lit(1), F.size(matches_)), first, step, lambda state: state["spans"])
    return matches, between, F.when(F.size(matches_) > 0, found).otherwise(F.array().cast(SPAN))


def _parts(string: Column, window: int) -> Column:
    """The string in parts that overlap by a window, so that each step reads a short text however long the string is."""
    return F.regexp_extract_all(string, F.lit(f"(?s)(?=(.{{1,{PART + window - 1}}})).{{1,{PART}}}"), F.lit(1))


def _entropy(part: Column, window: int) -> Column:
    """The largest entropy of a window in a short text; the sum of n * log2(n) over character counts is carried along."""
    weight = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    added = F.array(*(F.lit(weight[n] - weight[n - 1]) for n in range(1, window + 1)))  # by the n-th of a character
    count = lambda within, char: F.length(within) - F.length(F.replace(within, char, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        leaves, enters = F.substring(part, i - window, F.lit(1)), F.substring(part, i, F.lit(1))
        before = F.substring(part, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        after = F.substring(part, F.greatest(i - window + 1, F.lit(1)), F.least(i, F.lit(window)))
        less = F.when(i > window, F.element_at(added, count(before, leaves))).otherwise(0.0)
        # The character that enters is counted after the other one has left.
        total = state["total"] - less + F.element_at(added, count(after, enters))
        least = F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("total"), least.alias("least"))

    first = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    least = F.aggregate(F.sequence(F.lit(1), F.length(part)), first, step, lambda state: state["least"])
    return F.log2(F.lit(float(window))) - least / window


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` characters in a row."""
    return F.array_max(F.transform(_parts(string, window), lambda part: _entropy(part, window)))


def looks_random(string: Column, bits: float, allowed: str = ALLOWED) -> Column:
    """Whether a string is no row of words and numbers and has a window of so much entropy."""
    steady = F.regexp_count(string, F.lit(ODD_STEP)) * STEADY <= F.length(string)
    least = F.when(string.rlike(ONE_CASE), F.least(F.lit(bits), F.lit(ONE_CASE_BITS))).otherwise(F.lit(bits))
    return ~(string.rlike(allowed) & steady) & F.exists(_parts(string, WINDOW), lambda part: _entropy(part, WINDOW) >= least)


def find_secrets(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """Add ``known_spans`` and ``random_spans`` (code points, end exclusive) to the rows.

    A random string inside a known span is not told again. Null texts count as
    empty. Columns of ``docs`` keep their values.
    """
    own = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("scanned"))
    text = F.col("scanned")

    def searched(frame: DataFrame, rank: int, kind: str, pattern: str, keep) -> DataFrame:
        matches, between, spans = _spans(text, rank, kind, pattern, keep)
        frame = frame.withColumn(f"{kind}_matches", matches)
        frame = frame.withColumn(f"{kind}_between", F.when(F.size(f"{kind}_matches") > 0, between))
        return frame.withColumn(f"{kind}_spans", spans).drop(f"{kind}_matches", f"{kind}_between")

    for rank, (kind, pattern, least, group) in enumerate(KNOWN):
        part = lambda match: F.regexp_extract(match, pattern, group) if group else match
        own = searched(own, rank, kind, pattern, lambda match, i: F.length(part(match)) >= least)
    for rank, (kind, pattern, bits) in enumerate(RANDOM, len(KNOWN)):
        own = searched(own, rank, kind, pattern, lambda match, i: looks_random(match, bits, allowed))
    known = F.array_sort(F.concat(*(F.col(f"{kind}_spans") for kind, *_ in KNOWN)))
    own = own.withColumn("known_spans", known)
    random = F.array_sort(F.concat(*(F.col(f"{kind}_spans") for kind, *_ in RANDOM)))
    inside = lambda span: F.exists("known_spans", lambda k: (k["start"] <= span["start"]) & (span["end"] <= k["end"]))
    return own.select("row", "known_spans", F.filter(random, lambda span: ~inside(span)).alias("random_spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mask``; ``n_chars`` follows."""
    found = find_secrets(docs)
    spans, text = F.array_sort(F.concat("known_spans", "random_spans")), F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        apart = (span["start"] > state["at"]) | (state["at"] == 0)
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, first, step, rest)).otherwise(text)
    masked = found.select("row", clean.alias("clean"), (F.size(spans) > 0).alias("changed"))
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.col("clean")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("changed"), F.length("clean")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return masked.select(*(value.alias(name) for name, value in columns.items()))
