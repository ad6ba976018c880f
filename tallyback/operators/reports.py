"""Backtest reports: how the invoices of each decision or group went on to pay.

All sums of money are taken in integer cents (or integer ids) and divided
once, so a threshold never flips on floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.policy import Policy


def weight_units(weight: str) -> Column:
    """The weight of an invoice in integer hundredths: its id or its amount in cents.

    ``id`` is the weight the original reports used (id / 100); ``amount`` is
    the invoice amount.
    """
    if weight == "id":
        return F.col("payment_request_id").cast("long")
    if weight == "amount":
        return F.col("amount_requested_cent").cast("long")
    raise ValueError(f"unknown weight {weight!r}")


def excluded_ids(cohort: DataFrame, policy: Policy) -> DataFrame:
    """The ids left out of the reports: the policy's list, else the lowest cohort ids."""
    if policy.excluded_ids is not None:
        spark = cohort.sparkSession
        return spark.createDataFrame([(int(i),) for i in policy.excluded_ids], "payment_request_id long")
    return cohort.select("payment_request_id").orderBy("payment_request_id").limit(policy.excluded_id_count)


def report_rows(decisions: DataFrame, cohort: DataFrame, policy: Policy) -> DataFrame:
    """Final decisions with the cohort's labels and amounts, excluded ids left out."""
    labels = cohort.select(
        "payment_request_id", "amount_requested_cent", "due_date", "is_paid", "dpd30", "dpd60", "dpd90", "dpc120"
    )
    rows = decisions.select("payment_request_id", "auto_decision", "hardcut_check").join(labels.hint("merge"), "payment_request_id")
    return rows.join(F.broadcast(excluded_ids(cohort, policy)), "payment_request_id", "left_anti")


def matured(df: DataFrame, policy: Policy) -> DataFrame:
    """Invoices due at least ``maturity_days`` before the clock; a null due date drops."""
    cutoff = F.date_sub(E.date_literal(policy.as_of_day), policy.maturity_days)
    return df.where(F.col("due_date") <= cutoff)


def decision_outcomes(rows: DataFrame, weight: str) -> DataFrame:
    """Volume and invoice count per (decision, 30-day late label)."""
    return rows.groupBy("auto_decision", "dpd30").agg(
        E.cents_to_units(F.sum(weight_units(weight))).alias("total_volume"),
        F.count(F.lit(1)).alias("request_count"),
    )


def decision_loss_rates(rows: DataFrame, policy: Policy, weight: str) -> DataFrame:
    """Per decision, weighted 30- and 60-day late rates among matured invoices."""
    w = weight_units(weight)
    zero = F.lit(0).cast("long")
    agg = matured(rows, policy).groupBy("auto_decision").agg(
        F.sum(F.when(F.col("dpd30") == 1, w).otherwise(zero)).alias("_w30"),
        F.sum(F.when(F.col("dpd60") == 1, w).otherwise(zero)).alias("_w60"),
        F.sum(w).alias("_w"),
        F.count(F.lit(1)).alias("request_count"),
    )
    return agg.select(
        "auto_decision",
        E.ratio("_w30", "_w").alias("dpd30_rate"),
        E.ratio("_w60", "_w").alias("dpd60_rate"),
        E.cents_to_units("_w").alias("total_volume"),
        "request_count",
    )


def hardcut_report(rows: DataFrame) -> DataFrame:
    """Per hard-cut outcome: count, volume and the late and unpaid amounts and rates."""
    amt = F.col("amount_requested_cent").cast("long")
    zero = F.lit(0).cast("long")
    agg = rows.groupBy("hardcut_check").agg(
        F.count_distinct("payment_request_id").alias("total_pr"),
        F.sum(amt).alias("_t"),
        F.sum(F.when(F.col("dpd60") == 1, amt).otherwise(zero)).alias("_d60"),
        F.sum(F.when(F.col("dpd90") == 1, amt).otherwise(zero)).alias("_d90"),
        F.sum(F.when((F.col("dpd90") == 1) & E.is_false("is_paid"), amt).otherwise(zero)).alias("_d90u"),
        F.sum(F.when(F.col("dpc120") == 1, amt).otherwise(zero)).alias("_c120"),
    )
    return agg.select(
        "hardcut_check",
        "total_pr",
        E.cents_to_units("_t").alias("total_requested"),
        E.cents_to_units("_d60").alias("total_dpd60_amt"),
        E.cents_to_units("_d90").alias("total_dpd90_amt"),
        E.ratio("_d60", "_t").alias("dpd_60_rate"),
        E.ratio("_d90", "_t").alias("dpd_90_rate"),
        E.ratio("_d90u", "_t").alias("dpd_90_unpaid_rate"),
        E.cents_to_units("_c120").alias("dpc_120_unpaid"),
        E.ratio("_c120", "_t").alias("dpc_120_unpaid_rate"),
    )


def volume_by_label(cohort: DataFrame, label: str = "dpc120") -> DataFrame:
    """Cohort amount and count per value of one outcome label."""
    return cohort.groupBy(label).agg(
        E.cents_to_units(F.sum("amount_requested_cent")).alias("total_amount"),
        F.count(F.lit(1)).alias("request_count"),
    )


def late_share(flag: str, amount: str = "amount_requested_cent") -> tuple[Column, Column]:
    """Aggregates (flagged cents, all cents) for an amount-weighted late rate."""
    amt = F.col(amount).cast("long")
    return F.sum(F.when(F.col(flag) == 1, amt).otherwise(F.lit(0).cast("long"))), F.sum(amt)


def vintage_outcomes(labelled: DataFrame) -> DataFrame:
    """Approved invoices by creation month with their amount-weighted late rates."""
    month = F.trunc(E.to_day("created_at"), "month").alias("created_month")
    amt = F.col("amount_requested_cent").cast("long")
    zero = F.lit(0).cast("long")
    agg = labelled.groupBy(month).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum(amt).alias("_a"),
        *[F.sum(F.when(F.col(f"dpd{n}") == 1, amt).otherwise(zero)).alias(f"_d{n}") for n in (30, 60, 90)],
    )
    return agg.select(
        "created_month",
        "request_count",
        E.cents_to_units("_a").alias("amount"),
        *[E.ratio(f"_d{n}", "_a").alias(f"dpd{n}_rate") for n in (30, 60, 90)],
    )


def partner_summary(rows: DataFrame) -> DataFrame:
    """Per partner: cohort invoices, how many the policy auto-approves, and their late share."""
    amt = F.col("amount_requested_cent").cast("long")
    zero = F.lit(0).cast("long")
    auto = F.col("auto_decision") == F.lit("Auto Approve")
    agg = rows.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum(amt).alias("_a"),
        F.count_if(auto).alias("auto_count"),
        F.sum(F.when(auto, amt).otherwise(zero)).alias("_auto"),
        F.sum(F.when(F.col("dpd30") == 1, amt).otherwise(zero)).alias("_d30"),
    )
    return agg.select(
        "partner_id",
        "request_count",
        E.cents_to_units("_a").alias("amount"),
        "auto_count",
        E.cents_to_units("_auto").alias("auto_amount"),
        E.ratio("_d30", "_a").alias("dpd30_rate"),
    )


def segment_matrix(rows: DataFrame) -> DataFrame:
    """Invoices per (partner segment, client segment) with hard-cut passes and approvals."""
    return rows.groupBy("partner_segmentation", "client_segmentation").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("hardcut_check") == F.lit("Pass")).alias("hardcut_pass_count"),
        F.count_if(F.col("auto_decision") == F.lit("Auto Approve")).alias("auto_count"),
        E.cents_to_units(F.sum("amount_requested_cent")).alias("amount"),
    )


def threshold_sweep(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """For each score cut-off: invoices cut, kept, the cut share and the kept 30-day late rate.

    The cut-offs are a short literal list, expanded per invoice and reduced by
    a partial aggregate, so only one row per cut-off crosses the shuffle.
    """
    amt = F.col("amount_requested_cent").cast("long")
    zero = F.lit(0).cast("long")
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    rows = scored.select("model_probability", "dpd30", amt.alias("_amt"), grid)
    cut = F.col("model_probability") > F.col("threshold")
    kept = ~F.coalesce(cut, F.lit(False))
    every = scored.sparkSession.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    agg = rows.groupBy("threshold").agg(
        F.count_if(cut).alias("cut_count"),
        F.count_if(kept).alias("kept_count"),
        F.sum(F.when(kept & (F.col("dpd30") == 1), F.col("_amt")).otherwise(zero)).alias("_k30"),
        F.sum(F.when(kept, F.col("_amt")).otherwise(zero)).alias("_k"),
    )
    return every.join(agg, "threshold", "left").fillna(0, ["cut_count", "kept_count"]).select(
        F.round("threshold", 2).alias("threshold"),
        "cut_count",
        "kept_count",
        E.ratio("cut_count", F.col("cut_count") + F.col("kept_count")).alias("cut_share"),
        E.ratio("_k30", "_k").alias("kept_dpd30_rate"),
    )
