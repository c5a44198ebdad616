"""Skew-safe first-wins deduplication, group figures and reject reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_wins(df: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """Keep, per ``key``, the first row by ``order`` - what insert-or-ignore keeps.

    ``row_number() == 1`` plans a partial group limit before the shuffle, so a key with
    many repeats sends at most one row per input partition across the network.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def with_group_figures(rows: DataFrame, figures: DataFrame, key: list[str]) -> DataFrame:
    """Attach to every row the figures of its group; ``figures`` has one row per ``key``.

    Figures aggregated by ``key`` arrive partitioned by it, and a join on the same columns
    would reuse that partitioning, which keeps adaptive execution from splitting a hot group.
    Joining on a struct of the key gives both sides a shuffle of their own (the figures are
    the small side), so the rows of a hot group spread over several tasks.
    """
    left = rows.withColumn("__group", F.struct(*key))
    right = figures.withColumn("__group", F.struct(*key)).drop(*key)
    return left.join(right, "__group", "inner").drop("__group")


def null_reason(columns: list[str], prefix: str = "missing ") -> Column:
    """Short text naming the NULL columns among ``columns``; NULL when there are none."""
    names = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.when(names != "", F.concat(F.lit(prefix), names))
