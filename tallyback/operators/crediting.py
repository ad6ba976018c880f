"""History credited to a single cohort invoice.

Of all pairs of a cohort invoice and a history version that it can see, each history invoice
keeps one: the pair with the latest end of the version (the cohort invoice's day while it is
open), then the latest cohort invoice. Whatever a cohort invoice of an entity can see, the
entity's latest one can see too and comes before it. So only that one can keep a pair, and
pairs with the others need not be formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators.decision import STATE_COLUMNS
from tallyback.operators.history import HISTORY_COLUMNS
from tallyback.operators.versions import latest_per_key
from tallyback.policy import Policy


def latest_requests(cohort: DataFrame, key: str) -> DataFrame:
    """Each entity's latest cohort invoice: ``key``, ``rid``, its ``incoming`` time and ``day``."""
    last = F.max(F.struct(F.col("created_at").alias("incoming"), F.col("payment_request_id").alias("rid"))).alias("last")
    return cohort.where(F.col(key).isNotNull()).groupBy(key).agg(last).select(key, "last.*", E.to_day("last.incoming").alias("day"))


def kept_pairs(rows: DataFrame, cohort: DataFrame, key: str, unit: str, lag: int) -> DataFrame:
    """One pair per ``unit``: the row's columns with ``rid``, ``incoming`` and ``day``."""
    before = F.date_sub("day", lag)
    seen = rows.distinct().join(latest_requests(cohort, key), key)
    seen = seen.where((E.to_day("dbt_valid_from") < before) & (E.to_day("created_at") < before))
    seen = seen.withColumn("until", F.coalesce(E.to_day("dbt_valid_to"), "day"))
    return latest_per_key(seen, [unit], ("until", "incoming", "rid", "dbt_valid_from"))


def credited_state(cohort: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner state for each partner's latest cohort invoice; null for the others."""
    kept = kept_pairs(partners, cohort, "partner_id", "partner_id", 0).select(F.col("rid").alias("payment_request_id"), *STATE_COLUMNS)
    return cohort.select("payment_request_id", "partner_id").join(kept, "payment_request_id", "left")


def sums(prefix: str, flags: dict[str, Column]) -> list[Column]:
    """Number and amount in cents of the rows for which each flag holds."""
    amount = F.col("amount_requested_cent")
    counts = [F.count_if(flag).alias(f"{prefix}_{name}n") for name, flag in flags.items()]
    return counts + [F.coalesce(F.sum(F.when(flag, amount)), F.lit(0)).alias(f"{prefix}_{name.rstrip('_') or 'req'}") for name, flag in flags.items()]


def credited_history(versions: DataFrame, cohort: DataFrame, key: str, policy: Policy, track_lag: int) -> DataFrame:
    """Exposure and track-record sums like those of ``history_measures``, from kept pairs only."""
    rows = versions.select(*HISTORY_COLUMNS).where(F.col(key).isNotNull())
    late = E.days_past_due("paid_at", "due_date", F.col("day"))
    age = F.datediff("day", E.to_day("created_at"))
    exposure = {"": F.lit(True), "appr_": E.approved_flag(), "open_": E.open_flag()}
    exposure |= {f"dpc{n}_": E.open_flag() & (age > n) for n in policy.aging_days}
    exposure |= {f"dpd{n}_": E.open_flag() & (late >= n) for n in policy.delinquency_days}
    track = {"": F.lit(True), "appr_": E.approved_flag(), "late_": E.approved_flag() & (late >= policy.track_late_days)}
    out = cohort.select("payment_request_id", key)
    for prefix, flags, lag in (("x", exposure, 0), ("t", track, track_lag)):
        kept = kept_pairs(rows, cohort, key, "payment_request_id", lag)
        credited = kept.groupBy(F.col("rid")).agg(*sums(prefix, flags)).withColumnRenamed("rid", "payment_request_id")
        out = out.join(credited, "payment_request_id", "left")
    return out
