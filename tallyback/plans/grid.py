"""Backtesting many candidate policies at once, and tuning the segment bounds.

The point-in-time features are the costly part of a backtest; the rules that
turn them into decisions are cheap column expressions.  Candidate policies
are therefore grouped by the parameters that change the features (cohort
window, clock, limit rules, lists).  Each group builds its features once, with
a track record for every pair of lags from one pass over the history, and
stores them. Each policy of the group is then one expression over these narrow
rows, in a scan of its own, as the code for several at once is too long for the
JVM to compile. A map-side partial aggregate reduces the decisions, so only a few
rows per policy cross the shuffle.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import decision as D
from tallyback.operators import history as H
from tallyback.operators import reports as R
from tallyback.plans.backtest import Backtest
from tallyback.policy import AUTO, Policy
from tallyback.sources.store import stored

#: What a report on decisions needs of each invoice.
OUTCOMES = ("amount_requested_cent", "due_date", "dpd30", "dpd60")

# Policy fields used only after the features are built.
DECISION_FIELDS = (
    "history_basis",
    "history_minimum",
    "bucket_bounds",
    "client_dpc90_max",
    "client_dpc120_max",
    "partner_dpc90_max",
    "partner_dpc120_max",
    "manual_policy_value",
    "auto_policy_value",
    "auto_cells",
    "non_free_mail_cells",
    "model_threshold",
)


def feature_policy(policy: Policy) -> Policy:
    """The policy with its decision-only fields at their defaults: the key of its features."""
    base = Policy()
    return policy.replace(**{f: getattr(base, f) for f in DECISION_FIELDS})


class Lags(Backtest):
    """A backtest with the track records of several policies, which differ in their lags only."""

    def __init__(self, spark: SparkSession, root: str, policies: list[Policy]):
        super().__init__(spark, root, policies[0])
        self.others = {f"t{k}": p for k, p in enumerate(policies[1:], 1)}

    def specs(self) -> list[H.Spec]:
        return [*super().specs(), *[H.track_spec(p, prefix) for prefix, p in self.others.items()]]

    def tracks(self, side: str) -> list[DataFrame]:
        """Seasoned track records of one side, one table for each policy."""
        return [self.track(side), *[H.finish_track(self.history(side), H.SIDES[side], prefix) for prefix in self.others]]


def decision_features(bt: Lags) -> DataFrame:
    """Per reported cohort invoice: hard-cut inputs, numbered track records, free-mail flag and outcomes."""
    rules = bt.all_rules().select(
        "payment_request_id",
        "dpc90_rate_client",
        "dpc120_rate_client",
        "dpc90_rate_partner",
        "dpc120_rate_partner",
        "payment_request_approval_policy",
        "is_suspended",
    )
    out = rules
    for side in ("partner", "client"):
        for k, track in enumerate(bt.tracks(side)):
            t = track.select(
                "payment_request_id",
                F.col("total_approved").alias(f"{side}_approved_{k}"),
                F.col("total_approved_count").alias(f"{side}_approved_count_{k}"),
                F.col("dpd30_plus_rate").alias(f"{side}_late_rate_{k}"),
            )
            out = out.join(t, "payment_request_id", "left")
    cohort = bt.cohort()
    outcomes = cohort.select("payment_request_id", "amount_requested_cent", "due_date", "dpd30", "dpd60", "is_free_mail")
    outcomes = outcomes.join(F.broadcast(R.excluded_ids(cohort, bt.policy)), "payment_request_id", "left_anti")
    return outcomes.join(out, "payment_request_id", "left")


def policy_decision(policy: Policy, k: int) -> Column:
    """The final decision of ``policy`` as an expression over :func:`decision_features` columns.

    ``k`` is the number of the track records with its lags.
    """
    hardcut = D.first_failed(D.check_expressions(policy))
    segments = {}
    for side in ("partner", "client"):
        has = policy.has_history(F.col(f"{side}_approved_{k}"), F.col(f"{side}_approved_count_{k}"))
        segments[side] = policy.segment(has, F.col(f"{side}_late_rate_{k}"))
    free = F.coalesce(F.col("is_free_mail"), F.lit(False))
    return policy.decision(hardcut, segments["partner"], segments["client"], free)


def grid_report(spark: SparkSession, root: str, policies: list[Policy]) -> DataFrame:
    """Per candidate (its index in ``policies``) and decision: volume, and late rates of matured invoices.

    ``request_count`` and ``total_volume`` cover all reported cohort invoices;
    the matured columns and rates match the amount-weighted loss report of a
    single backtest with that policy.
    """
    groups: dict[Policy, dict[Policy, list[tuple[int, Policy]]]] = {}
    for i, p in enumerate(policies):
        features = feature_policy(p)
        lagless = features.replace(partner_track_lag=0, client_track_lag=0)
        groups.setdefault(lagless, {}).setdefault(features, []).append((i, p))
    parts = []
    for key, lags in groups.items():
        f = stored(decision_features(Lags(spark, root, list(lags))))
        decided = [
            f.select(*OUTCOMES, F.lit(i).alias("policy_id"), policy_decision(p, k).alias("auto_decision"))
            for k, members in enumerate(lags.values())
            for i, p in members
        ]
        rows = functools.reduce(DataFrame.union, decided)
        amt = F.col("amount_requested_cent").cast("long")
        zero = F.lit(0).cast("long")
        mature = F.col("due_date") <= F.date_sub(E.date_literal(key.as_of_day), key.maturity_days)
        parts.append(
            rows.groupBy("policy_id", "auto_decision").agg(
                F.count(F.lit(1)).alias("request_count"),
                F.sum(amt).alias("_all"),
                F.count_if(mature).alias("matured_count"),
                F.sum(F.when(mature, amt).otherwise(zero)).alias("_m"),
                F.sum(F.when(mature & (F.col("dpd30") == 1), amt).otherwise(zero)).alias("_m30"),
                F.sum(F.when(mature & (F.col("dpd60") == 1), amt).otherwise(zero)).alias("_m60"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "policy_id",
        "auto_decision",
        "request_count",
        E.cents_to_units("_all").alias("total_volume"),
        "matured_count",
        E.cents_to_units("_m").alias("matured_volume"),
        E.ratio("_m30", "_m").alias("dpd30_rate"),
        E.ratio("_m60", "_m").alias("dpd60_rate"),
    )


def default_grid(base: Policy | None = None) -> list[Policy]:
    """Candidates around ``base``: two lag pairs, three bucket bound sets, three hard-cut strictness levels."""
    base = base or Policy()
    out = []
    for lags in ((base.partner_track_lag, base.client_track_lag), (30, 30)):
        for bounds in (base.bucket_bounds, (0.10, 0.25, 1.01), (0.20, 0.40, 1.01)):
            for scale in (0.5, 1.0, 2.0):
                out.append(
                    base.replace(
                        partner_track_lag=lags[0],
                        client_track_lag=lags[1],
                        bucket_bounds=bounds,
                        client_dpc90_max=base.client_dpc90_max * scale,
                        client_dpc120_max=base.client_dpc120_max * scale,
                        partner_dpc90_max=base.partner_dpc90_max * scale,
                        partner_dpc120_max=base.partner_dpc120_max * scale,
                    )
                )
    return out


def _describe(spark: SparkSession, policies: list[Policy]) -> DataFrame:
    """One row of parameters per candidate policy."""
    rows = [
        (
            i,
            p.partner_track_lag,
            p.client_track_lag,
            float(p.bucket_bounds[0]),
            float(p.bucket_bounds[1]),
            float(p.client_dpc90_max),
            float(p.client_dpc120_max),
            float(p.partner_dpc90_max),
            float(p.partner_dpc120_max),
            float(p.history_minimum),
        )
        for i, p in enumerate(policies)
    ]
    return spark.createDataFrame(
        rows,
        "policy_id int, partner_track_lag int, client_track_lag int, bucket_1 double, bucket_2 double, "
        "client_dpc90_max double, client_dpc120_max double, partner_dpc90_max double, partner_dpc120_max double, "
        "history_minimum double",
    )


def policy_grid_backtest(spark: SparkSession, root: str, policies: list[Policy] | None = None) -> DataFrame:
    """Decision volumes and late rates for every candidate policy, with its parameters."""
    policies = policies or default_grid()
    report = grid_report(spark, root, policies)
    return F.broadcast(_describe(spark, policies)).join(report, "policy_id")


def _summary(report: DataFrame) -> DataFrame:
    """Per candidate: automatic approval rate and the amount-weighted 30-day late rate of approvals."""
    auto = F.col("auto_decision") == F.lit(AUTO)
    return report.groupBy("policy_id").agg(
        E.ratio(F.sum(F.when(auto, F.col("request_count")).otherwise(F.lit(0))), F.sum("request_count")).alias(
            "auto_rate"
        ),
        F.max(F.when(auto, F.col("dpd30_rate"))).alias("auto_dpd30_rate"),
    )


def tune_segment_bounds(
    spark: SparkSession,
    root: str,
    base: Policy | None = None,
    target_rate: float | None = None,
    steps: tuple[float, ...] = (0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.50),
) -> DataFrame:
    """Rank candidate (bucket 1, bucket 2) bounds of the late share; mark the chosen pair.

    A pair meets the target when its automatic approval rate reaches
    ``target_rate`` (default: the rate of ``base``).  Among those the lowest
    approved 30-day late rate wins, then the higher approval rate, then the
    smaller bounds.  ``base`` itself is candidate 0. Rates are over the whole cohort.
    """
    base = (base or Policy()).replace(excluded_ids=())
    pairs = [(a, b) for a in steps for b in steps if b > a]
    candidates = [base] + [base.replace(bucket_bounds=(a, b, base.bucket_bounds[2])) for a, b in pairs]
    summary = _summary(grid_report(spark, root, candidates))
    bounds = spark.createDataFrame(
        [(i, float(p.bucket_bounds[0]), float(p.bucket_bounds[1])) for i, p in enumerate(candidates)],
        "policy_id int, bucket_1 double, bucket_2 double",
    )
    rows = F.broadcast(bounds).join(summary, "policy_id")
    target = (
        F.lit(target_rate)
        if target_rate is not None
        else F.max(F.when(F.col("policy_id") == 0, F.col("auto_rate"))).over(Window.partitionBy())
    )
    rows = rows.withColumn("target_rate", target).withColumn(
        "meets_target", F.coalesce(F.col("auto_rate") >= F.col("target_rate"), F.lit(False))
    )
    order = Window.orderBy(
        F.col("meets_target").desc(),
        F.col("auto_dpd30_rate").asc_nulls_last(),
        F.col("auto_rate").desc_nulls_last(),
        "bucket_1",
        "bucket_2",
    )
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.select(
        "policy_id",
        "bucket_1",
        "bucket_2",
        "auto_rate",
        "auto_dpd30_rate",
        "target_rate",
        "meets_target",
        "rank",
        ((F.col("rank") == 1) & F.col("meets_target")).alias("chosen"),
    )

