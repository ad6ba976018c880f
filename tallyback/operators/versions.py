"""Operators on versioned (type-2) tables.

A versioned table has one row per version of an entity, valid from
``dbt_valid_from`` to ``dbt_valid_to`` (null on the open version).  "Latest"
means last in :func:`version_order`: the latest ``dbt_valid_from``, an open
version after a closed one that starts at the same moment, and then the
remaining columns, so that the choice is total and repeatable.  Exact repeated
rows are indistinguishable, so picking one of them is the same as counting the
row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = "_is_open"


def version_order(df: DataFrame, first: tuple[str, ...] = ("dbt_valid_from",)) -> list[Column]:
    """Ascending total order of the versions of one entity (nulls first).

    ``first`` leads the order; then an open version sorts after a closed
    one, then every other column of ``df`` in schema order.
    """
    cols = [F.col(c) for c in first]
    names = set(first)
    if "dbt_valid_to" in df.columns and "dbt_valid_to" not in names:
        cols += [F.col("dbt_valid_to").isNull(), F.col("dbt_valid_to")]
        names.add("dbt_valid_to")
    cols += [F.col(c) for c in df.columns if c not in names and not c.startswith("_")]
    return cols


def latest_per_key(df: DataFrame, keys: list[str], first: tuple[str, ...] = ("dbt_valid_from",)) -> DataFrame:
    """One row per key: the row last in :func:`version_order`.

    It is the maximum per key of the row's columns in that order. Each task first reduces its own
    rows to one for each key (it sorts them by key to do so), so a key with many versions sends
    few rows. All columns of ``df`` travel, so select what is needed first.
    """
    payload = [c for c in df.columns if c not in keys]
    order = version_order(df.select(*payload), first)
    packed = F.struct(*order, *[F.col(c) for c in payload if c.startswith("_")])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def current_versions(versions: DataFrame, *apart: str) -> DataFrame:
    """Each invoice's open version (null ``dbt_valid_to``), the latest if several.

    Versions that differ in a column of ``apart`` don't compete: there is one for each of its values.
    """
    return latest_per_key(versions.where(F.col("dbt_valid_to").isNull()), ["payment_request_id", *apart])


def state_as_of(versions: DataFrame, at: Column, key: str = "payment_request_id") -> DataFrame:
    """Each entity as it stood at ``at``: the latest row valid then.

    A row is valid when ``dbt_valid_from <= at`` and ``dbt_valid_to`` is null
    or later than ``at``.  Entities with no valid row are absent.
    """
    valid = versions.where(
        (F.col("dbt_valid_from") <= at) & (F.col("dbt_valid_to").isNull() | (F.col("dbt_valid_to") > at))
    )
    return latest_per_key(valid, [key])


def chain_audit(versions: DataFrame, key: str) -> DataFrame:
    """Per entity, counts of broken version history.

    Distinct rows are ordered by :func:`version_order`; for consecutive pairs
    an overlap is an earlier open version or one ending after the next starts,
    a gap one ending before the next starts.  Repeats are rows beyond the first
    of each identical set.  Only entities with something wrong are returned.
    """
    cols = versions.columns
    distinct = versions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(key).orderBy(*version_order(distinct.select(*[c for c in cols if c != key])))
    nxt = F.lead("dbt_valid_from").over(w)
    flagged = distinct.select(
        key,
        "_copies",
        F.col("dbt_valid_to").isNull().alias("_open"),
        F.when(nxt.isNotNull() & (F.col("dbt_valid_to").isNull() | (F.col("dbt_valid_to") > nxt)), 1)
        .otherwise(0)
        .alias("_overlap"),
        F.when(nxt.isNotNull() & (F.col("dbt_valid_to") < nxt), 1).otherwise(0).alias("_gap"),
    )
    out = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("version_count"),
        F.count_if("_open").alias("current_count"),
        F.sum("_overlap").cast("bigint").alias("overlap_count"),
        F.sum("_gap").cast("bigint").alias("gap_count"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeat_count"),
    )
    return out.where(
        (F.col("current_count") != 1)
        | (F.col("overlap_count") > 0)
        | (F.col("gap_count") > 0)
        | (F.col("repeat_count") > 0)
    )
