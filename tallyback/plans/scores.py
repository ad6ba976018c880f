"""Watching the model's scores from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyback.functions import expressions as E
from tallyback.operators.scores import SCORE_COLUMNS
from tallyback.sources.parts import PART, PartedTable
from tallyback.sources.store import Store
from tallyback.sources.tables import Tables

#: Accuracy of a month's sketch: its ranks are off by about 0.001.
SKETCH_SIZE = 4_000
#: A month's distribution is compared by so many of its quantiles.
POINTS = 1_000
SUMMARY = "month date, score_count long, sketch binary"


def month_summaries(scores: DataFrame) -> DataFrame:
    """One row for each month of ``scored_at``: how many different score rows, and a sketch of their values."""
    valid = scores.select(*SCORE_COLUMNS).where(F.col("model_probability").between(0, 1)).distinct()
    month = F.trunc(E.to_day("scored_at"), "month").alias("month")
    return valid.groupBy(month).agg(F.count("*").alias("score_count"), F.kll_sketch_agg_double("model_probability", F.lit(SKETCH_SIZE)).alias("sketch"))


def model_score_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the scores' distribution has moved since the month before.

    Each month's summary is stored. A run reads only scores from the last stored month on, which may have grown.
    drift is the largest difference between the two months' shares of scores up to any value.
    """
    table = PartedTable(Store(spark, root), "score_months")
    scores, known = Tables(spark, root).scores, table.folders()
    if known:
        last = max(known)
        scores = scores.where(F.col("scored_at") >= E.ts_literal(f"{last // 12:04d}-{last % 12 + 1:02d}-01 00:00:00"))
    number = F.year("month") * 12 + F.month("month") - 1
    new = month_summaries(scores).withColumn(PART, number.cast("long"))
    table.replace(new, [max(known)] if known else None)
    months = table.read(T.StructType.fromDDL(SUMMARY))
    ranks = F.array(*[F.lit((k + 0.5) / POINTS) for k in range(POINTS)])
    points = months.select("month", "score_count", "sketch", F.kll_sketch_get_quantile_double("sketch", ranks).alias("own"))
    points = points.withColumn("earlier", F.lag("own").over(Window.orderBy("month")))  # a row for each month
    steps = [points.where("earlier is not null").select("month", F.explode(c).alias("value"), F.lit(step).alias("step")) for c, step in (("own", 1), ("earlier", -1))]
    by_value = steps[0].union(steps[1]).groupBy("month", "value").agg(F.sum("step").alias("step"))
    gap = F.abs(F.sum("step").over(Window.partitionBy("month").orderBy("value"))) / POINTS
    drift = by_value.withColumn("gap", gap).groupBy("month").agg(F.max("gap").alias("drift"))
    median = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_probability")
    return points.select("month", "score_count", median).join(drift, "month", "left")
