"""The model score feed: one score per invoice, merges and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = ["payment_request_id", "model_probability", "model_version", "scored_at"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per invoice id: the latest ``scored_at``, then the highest probability.

    The order (scored_at, probability with nulls lowest, version) is total, so
    taking its maximum is associative: merging batches in any split gives the
    same table as reducing the whole feed at once.
    """
    packed = F.struct("scored_at", "model_probability", "model_version")
    best = scores.groupBy("payment_request_id").agg(F.max(packed).alias("_s"))
    return best.select(
        "payment_request_id",
        F.col("_s.model_probability").alias("model_probability"),
        F.col("_s.model_version").alias("model_version"),
        F.col("_s.scored_at").alias("scored_at"),
    )


def merge_scores(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of scores into the stored table by invoice id."""
    both = batch.select(*SCORE_COLUMNS)
    if stored is not None:
        both = stored.select(*SCORE_COLUMNS).unionByName(both)
    return latest_scores(both)


def rescored_ids(scores: DataFrame) -> DataFrame:
    """Invoice ids with more than one distinct score row, and how many."""
    distinct = scores.select(*SCORE_COLUMNS).distinct()
    return (
        distinct.groupBy("payment_request_id")
        .agg(F.count(F.lit(1)).alias("distinct_scores"))
        .where(F.col("distinct_scores") > 1)
    )


def score_audit(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Counts of problems in the feed, one row for each of the five issues."""
    per_row = scores.groupBy(*SCORE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy("payment_request_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = requests.select("payment_request_id").distinct()
    unknown = per_id.join(known, "payment_request_id", "left_anti")
    p = F.col("model_probability")

    def issue(df: DataFrame, name: str, value) -> DataFrame:
        return df.agg(F.lit(name).alias("issue"), F.coalesce(value, F.lit(0)).cast("bigint").alias("count"))

    parts = [
        issue(per_id, "repeated_id", F.count_if(F.col("_rows") > 1)),
        issue(per_row, "exact_repeat", F.sum(F.col("_copies") - 1)),
        issue(scores, "null_probability", F.count_if(p.isNull())),
        issue(scores, "out_of_range", F.count_if((p < 0) | (p > 1))),
        issue(unknown, "unknown_invoice", F.count(F.lit(1))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
