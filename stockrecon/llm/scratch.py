"""Intermediate tables in the session's shared scratch folder, and what workers keep between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from stockrecon.config import new_work_dir

_held: dict = {}


def written(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write a table once and read it back.

    This cuts lineage, outlives executors, and lets the planner see the table's true size, so
    that it broadcasts a small one and splits skewed keys of a large one.
    """
    path = f"{folder or new_work_dir(df.sparkSession, 'tables')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held(build: Callable, spec: str):
    """``build(spec)``, kept in this worker process until another operator asks for tables of its own.

    Workers serve the tasks of all operators in turn, so each holds the tables of the last one only.
    """
    if (build, spec) not in _held:
        release()
        _held[build, spec] = build(spec)
    return _held[build, spec]


def release() -> None:
    """Free what this worker process keeps for other operators."""
    _held.clear()
    give_back()


def give_back() -> None:
    """Return freed memory to the system.

    Workers stay for the tasks to come.  What they have freed counts as theirs until then, which an
    executor of several workers notices.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # C libraries other than glibc have none
    if trim:
        trim(0)
