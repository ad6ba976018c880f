"""Shuffling rows by group, and joining them with what is known of their group, where a few groups may hold most rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large from this share of all grouped rows on, so there are fewer large groups than this.
LARGE_GROUPS = 10_000


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows shuffled by ``keys`` to all of the session's shuffle partitions.

    Adaptive execution would merge partitions by their compressed size. Versions of invoices take
    many times that in memory, so merged ones fill a task. It leaves a given number alone.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_unique(rows: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    """Left join of ``rows`` with other tables, all of which have at most one row for each value of ``key``.

    A chain of joins holds a sort of each table in memory at the same time. Here one sort takes the
    rows of all tables, and those of a value become one. No key in ``rows`` may be null.
    """
    tables = [rows, *others]
    packed = [t.select(key, F.struct(*[c for c in t.columns if c != key]).alias("_row")) for t in tables]
    kinds = [p.schema["_row"].dataType for p in packed]
    slots = [
        p.select(key, *[(F.col("_row") if i == k else F.lit(None).cast(kind)).alias(f"_row{k}") for k, kind in enumerate(kinds)])
        for i, p in enumerate(packed)
    ]
    merged = spread(reduce(DataFrame.unionByName, slots), key).groupBy(key).agg(*[F.max(f"_row{k}").alias(f"_row{k}") for k in range(len(tables))])
    columns = [F.col(f"_row{k}.{c}").alias(c) for k, t in enumerate(tables) for c in t.columns if c != key]
    return merged.where("_row0 is not null").select(key, *columns)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has a row for each value of the keys.

    Its column ``size`` is how many of the rows belong to a group. Large groups are broadcast, as
    there can only be a few; the rest are joined by a shuffle in which no key has many rows.
    Both tables are read more than once, so they should be stored and narrow.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_GROUPS > total
    large, rest = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    others = rows.join(large.select(*keys), keys, "left_anti").join(rest, keys, "left")
    return rows.join(large, keys).unionByName(others)
