"""Numbering rows within a key without one task holding the whole key.

A plain ``row_number()`` over ``partitionBy(key)`` sends every row of a key to
one task, so a partner holding a third of all invoices would be numbered by a
single core.  Here rows are numbered inside (key, day) buckets, and each
bucket's offset is the running total of the key's earlier buckets.  The
offsets come from a table with one row per (key, day), so the largest task
holds one key's rows of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyback.sources.store import stored


def sequence_within(df: DataFrame, key: str, time_col: str, tie: str, name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... per ``key`` in order of (``time_col``, ``tie``).

    Rows with a null ``time_col`` sort first, as in an ascending SQL order.
    """
    bucket = F.to_date(time_col)
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(F.col(time_col).asc_nulls_first(), tie)),
    )
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [local[key].eqNullSafe(offsets[key]), local["_bucket"].eqNullSafe(offsets["_bucket"])])
    return joined.select(
        *[local[c] for c in df.columns], (offsets["_offset"] + local["_local"]).cast("bigint").alias(name)
    )


def rank_all(df: DataFrame, order: list[str], name: str, total: str) -> DataFrame:
    """Add ``name``, each row's position from 1 in the order of all rows, and ``total``, their number.

    Rows are sorted in ranges of ``order``, which splits a common first value by the next
    column. A range's rows are numbered in its task, and follow the rows of the ranges before.
    """
    within = (1 << 33) - 1
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("_range", F.shiftright("_at", 33)))
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn(total, F.sum("_n").over(Window.partitionBy()))
    position = F.col("_before") + F.col("_at").bitwiseAND(F.lit(within)) + 1
    return ranged.join(offsets, "_range").select(*df.columns, position.alias(name), total)
