"""Pull remote count rows in parallel, contiguous key ranges, and concatenate batches.

Instead of client-side LIMIT/OFFSET pages, the id range is split into contiguous
half-open ranges that together cover every id exactly once; each range is one
partition, read by an executor.  With JDBC, ``spark.read.jdbc(column=..., lowerBound=,
upperBound=, numPartitions=)`` does the same split inside one scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def id_ranges(lower: int, upper: int, n: int) -> list[tuple[int | None, int | None]]:
    """``n`` contiguous half-open ranges covering every integer (open at both ends).

    The first range has no lower bound and the last no upper bound, so ids outside
    [lower, upper] - rows that arrive after the bounds were taken - are still read once.
    """
    n = max(1, int(n))
    span = max(upper - lower + 1, 1)
    cuts = [lower + (span * k) // n for k in range(1, n)]
    cuts = sorted(set(cuts))
    bounds = [None, *cuts, None]
    return list(zip(bounds[:-1], bounds[1:]))


def table_id_ranges(df: DataFrame, column: str, n: int) -> list[tuple[int | None, int | None]]:
    """Ranges from the column's min and max (one small aggregate, answered from
    Parquet footers where possible)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return [(None, None)]
    return id_ranges(int(row["lo"]), int(row["hi"]), n)


def range_filter(column: str, lo: int | None, hi: int | None) -> Column:
    """``lo <= column < hi``; a ``None`` bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) < F.lit(hi))
    return cond


def chunked_extract(read_range: Callable[[int | None, int | None], DataFrame],
                    ranges: list[tuple[int | None, int | None]]) -> DataFrame:
    """Union of ``read_range(lo, hi)`` over the ranges (``None`` is an open bound).

    ``read_range`` returns the rows with ``lo <= id < hi``; with ``range_filter`` on a
    Parquet scan the bounds are pushed down, so each range reads only its row groups.
    """
    return reduce(DataFrame.unionByName, [read_range(lo, hi) for lo, hi in ranges])


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate extracted batches by column name, keeping every repeated row."""
    return reduce(lambda a, b: a.unionByName(b), batches)


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = "id", num_partitions: int = 8,
               bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a remote table over JDBC in ``num_partitions`` parallel id ranges.

    Bounds default to the table's min and max id (one small query).  Spark's stride
    split sends ids below the lower bound to the first range and above the upper
    bound to the last, so every row is read exactly once.
    """
    props = dict(properties or {})
    reader = spark.read
    if partition_column is None:
        return reader.jdbc(url, table, properties=props)
    if bounds is None:
        q = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
        row = reader.jdbc(url, q, properties=props).first()
        bounds = (row[0], row[1]) if row is not None and row[0] is not None else (0, 0)
    lo, hi = int(bounds[0]), int(bounds[1])
    return reader.jdbc(url, table, column=partition_column, lowerBound=lo,
                       upperBound=max(hi, lo + 1), numPartitions=num_partitions,
                       properties=props)
