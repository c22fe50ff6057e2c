"""Dealing rows out to tasks by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.prefix import default_chunks

#: Events that a task holds on average when they are dealt out in order.
TASK_EVENTS = 500_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one of as many tasks as the session has shuffle partitions.

    Spark joins small partitions into tasks by their compressed size. Events compress well, so such a task may hold many
    millions of them; the number given here is kept. What groups or sorts by ``keys`` next needs no other shuffle.
    """
    return df.repartition(default_chunks(df), *keys)


def in_order(events: DataFrame) -> Callable[..., DataFrame]:
    """Like ``spread``, for tables over ``events`` that are written in the order of their keys.

    Each task takes a range of keys, NULLs first. Sorting the finished table by them then needs no other shuffle, which would
    compute the table a second time to find its ranges, and few tasks write to the same date. The number of tasks follows
    the number of events, so that a task's memory does not grow with them.
    """
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-events.count() // TASK_EVENTS))
    return lambda df, *keys: df.repartitionByRange(tasks, *[F.col(key).asc_nulls_first() for key in keys])
