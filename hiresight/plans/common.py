"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from hiresight.runtime import run_dir, run_time, stored
from hiresight.sources.tables import read_table


def tables(spark: SparkSession, base_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def resolve_now(now: _dt.datetime | None) -> _dt.datetime:
    """The caller's run time, or the current time taken once for the run."""
    return run_time() if now is None else now


def write_then_return(spark: SparkSession, job: str, df: DataFrame,
                      writer: Callable[[DataFrame, str], None], out_dir: str | None = None,
                      order: Sequence[str | Column] = ()) -> DataFrame:
    """Write ``df`` with ``writer`` to a new folder of this run and return its rows.

    The rows are stored as a table first, so that the job runs once, leaves
    nothing in the executors' memory and survives their loss.  A stored table
    has no order, so ``order`` sorts what is written and returned.
    """
    kept = stored(df, job)
    if order:
        kept = kept.orderBy(*order)
    writer(kept, out_dir or run_dir(spark, job))
    return kept
