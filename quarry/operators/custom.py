"""Hooks for user code: external programs, custom aggregates and group functions.

Built-in operators of this package never use these; they are for work that
only a user's own program or Python function can express.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAB_FORMAT = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' LINES TERMINATED BY '\\n'"


def ship_program(spark, local_path: str) -> str:
    """Ship a program file to every executor and return the path to run it by.

    Executors of a cluster fetch shipped files into their working folder; in
    local mode they are read from the session's file root.
    """
    spark.sparkContext.addFile(local_path)
    name = os.path.basename(local_path)
    master = spark.sparkContext.master
    return SparkFiles.get(name) if master.startswith("local") else name


def python_command(script: str) -> str:
    """Command line that runs a Python script with the interpreter Spark's workers use."""
    python = os.environ.get("PYSPARK_PYTHON") or sys.executable or "python3"
    return f"{python} {script}"


def pipe_rows(df: DataFrame, command: str, output_schema: str) -> DataFrame:
    """Send rows as tab-separated lines through an external program on each task.

    The program reads rows on stdin and writes tab-separated lines that are
    typed by ``output_schema`` (for example ``'year STRING, temperature STRING'``).
    """
    spark, view = df.sparkSession, f"pipe_input_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    piped = spark.sql(
        f"SELECT TRANSFORM({cols}) {_TAB_FORMAT} USING '{command}' AS ({output_schema}) {_TAB_FORMAT} FROM {view}"
    )
    spark.catalog.dropTempView(view)
    return piped


def pipe_map_reduce(
    df: DataFrame, mapper: str, map_schema: str, reducer: str, reduce_schema: str, key: str, combiner: str | None = None
) -> DataFrame:
    """External mapper, then a shuffle that groups and sorts by ``key``, then an external reducer.

    The reducer of each task reads the lines of whole groups, sorted by key,
    as a streaming reducer expects. A ``combiner`` reads and writes the mapper's
    columns; it runs on each task's own lines, sorted by key, before the shuffle,
    so that a key which fills many lines sends few.
    """
    mapped = pipe_rows(df, mapper, map_schema)
    if combiner:
        mapped = pipe_rows(mapped.sortWithinPartitions(key), combiner, map_schema)
    grouped = mapped.repartition(F.col(key)).sortWithinPartitions(key)
    return pipe_rows(grouped, reducer, reduce_schema)


# Partial results that a task gathers before it combines them, combined states that it
# holds at most, and the groups in which the states of one key meet before the last merge.
STATES_HELD, ROWS_HELD, MERGE_GROUPS = 64, 500_000, 64


def _whole_keys(batches: Iterator[pd.DataFrame], keys: list[str], combine: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted states in parts that hold all states of their keys; those of a key that fills many batches are combined."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        own, last = held[keys], held[keys].iloc[-1]
        others = (own.ne(last) & ~(own.isna() & last.isna())).any(axis=1).to_numpy().nonzero()[0]
        start = others[-1] + 1 if len(others) else 0
        if start:
            yield held.iloc[:start]
        held = combine(held.iloc[start:])
    if held is not None:
        yield held


def aggregate_custom(
    df: DataFrame,
    keys: list[str],
    partial: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    partial_schema: str,
    result_schema: str,
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    merge_many: bool = False,
) -> DataFrame:
    """A user aggregate in phases, like a combiner and a reducer.

    ``partial`` turns each Arrow batch of a task into partial states per key;
    the states are shuffled by key and ``merge`` folds all states of one key into
    the result row. Only states cross the shuffle.

    ``combine`` folds states of any keys into fewer states of the same form. With it,
    each task combines its batches, and the states of a key are combined in separate
    groups of tasks first, so that no task has to hold all states of a hot key.

    With ``merge_many``, which needs ``combine``, ``merge`` gets the states of many keys
    at once, all of each key, and returns a row for each. A call for every single key
    takes longer than its work where keys are many and small.
    """
    if merge_many and combine is None:
        raise ValueError("merge_many needs combine")

    def combined(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for part in parts:
            held.append(part)
            if len(held) == STATES_HELD:
                held = [combine(pd.concat(held))]
                if len(held[0]) > ROWS_HELD:
                    yield held.pop()
        if held:
            yield combine(pd.concat(held))

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (partial(batch) for batch in batches if len(batch))
        yield from combined(parts) if combine else parts

    states = df.mapInPandas(partials, partial_schema)
    if combine:
        spread = states.withColumn("_merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        states = spread.repartition(*keys, "_merge_group").drop("_merge_group").mapInPandas(
            lambda batches: combined(batch for batch in batches if len(batch)), partial_schema
        )
    if merge_many:
        return states.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
            lambda batches: map(merge, _whole_keys(batches, keys, combine)), result_schema
        )
    return states.groupBy(*keys).applyInPandas(merge, result_schema)


def table_function(fn: Callable[..., Iterable[tuple]], schema: str, setup: Callable[[], object] | None = None):
    """A function that returns none, one or many rows, for ``lateralJoin`` and for SQL.

    ``fn`` gets the arguments of one call and yields tuples typed by ``schema``. With a
    ``setup``, which runs once per task, its result comes before the arguments. To call the
    function from SQL, register it with ``spark.udtf.register(name, function)``.
    """

    class Function:
        def __init__(self) -> None:
            self.first = (setup(),) if setup else ()

        def eval(self, *args):
            yield from fn(*self.first, *args)

    return F.udtf(Function, returnType=schema)


def flat_map(df: DataFrame, fn: Callable[..., Iterable[tuple]], args: list[str], schema: str, setup: Callable[[], object] | None = None) -> DataFrame:
    """The rows of ``df``, each once for every row that ``fn`` returns for its columns ``args``.

    The columns of ``schema`` are added; rows for which ``fn`` returns none are left out.
    """
    return df.lateralJoin(table_function(fn, schema, setup)(*(F.col(name).outer() for name in args)))


def _runs_of_keys(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Each batch in parts that hold one key; null keys are equal."""
    for batch in batches:
        own = batch[keys]
        before = own.shift()
        turns = (own.ne(before) & ~(own.isna() & before.isna())).any(axis=1).to_numpy().nonzero()[0]
        starts = sorted({0, *turns.tolist()}) if len(batch) else []
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            key = tuple(None if pd.isna(value) else value for value in own.iloc[start])
            yield key, batch.iloc[start:end]


def reduce_groups(
    df: DataFrame, keys: list[str], fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterable[pd.DataFrame]], schema: str, order: list[str | Column] | None = None
) -> DataFrame:
    """A user function that goes through all rows of each key, in order.

    ``fn`` gets the key and an iterator over the group's rows, sorted by ``order``, in parts
    of limited size, and yields DataFrames typed by ``schema``. A group is never held
    whole, so one key may have more rows than a task has memory; what ``fn``
    leaves unread is skipped.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, parts in groupby(_runs_of_keys(batches, keys), key=itemgetter(0)):
            yield from fn(key, (part for _, part in parts))

    return df.repartition(*keys).sortWithinPartitions(*keys, *(order or [])).mapInPandas(run, schema)
