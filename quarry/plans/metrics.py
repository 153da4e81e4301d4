"""Counts gathered while another job passes over the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """``df`` with named aggregates that the first job over it gathers in passing.

    Read ``observation.get`` after that job; the rows are not read again for it.
    """
    observation = Observation()
    return df.observe(observation, *(value.alias(name) for name, value in metrics.items())), observation
