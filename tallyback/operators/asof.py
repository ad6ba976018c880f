"""As-of lookups of a dimension row by entity and decision day.

A dimension row becomes visible from an activation day on and stays visible;
the lookup returns, for each (entity, day) probe, the visible row that is last
in a given order.  Rows are folded per (entity, activation day) with a
max-of-struct aggregate, probes are the distinct (entity, day) pairs, and one
running max per entity over those few rows answers every probe.  No probe is
paired with every dimension row, and a large entity costs one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyback.functions import expressions as E


def asof_lookup(
    probes: DataFrame,
    dim: DataFrame,
    key: str,
    activation: Column,
    order: list[Column],
    payload: list[str],
    lo: dt.date,
    hi: dt.date,
) -> DataFrame:
    """For each distinct (key, day) of ``probes``: the payload of the visible row last in ``order``.

    ``activation`` is the first day a dimension row is visible.  Probe days
    must lie in ``[lo, hi]``.  Returns ``key``, ``day`` and the payload
    columns, null when nothing is visible.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in payload])
    rows = dim.where(F.col(key).isNotNull()).select(key, activation.alias("day"), packed.alias("_row"))
    rows = rows.where(F.col("day").isNotNull() & (F.col("day") <= E.date_literal(hi)))
    rows = rows.withColumn("day", F.greatest(F.col("day"), E.date_literal(lo)))
    rows = rows.groupBy(key, "day").agg(F.max("_row").alias("_row")).withColumn("_probe", F.lit(0))
    asks = probes.select(key, "day").where(F.col(key).isNotNull()).distinct()
    asks = asks.select(key, "day", F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), F.lit(1).alias("_probe"))
    w = Window.partitionBy(key).orderBy("day", "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.unionByName(asks).select(key, "day", "_probe", F.max("_row").over(w).alias("_row"))
    seen = seen.where(F.col("_probe") == 1)
    return seen.select(key, "day", *[F.col(f"_row.{c}").alias(c) for c in payload])
