"""What the policy's decisions cost and save, and how sure that is.

Late rates with any of the hard cuts switched off, intervals around the late rates, payment
times that allow for invoices still unpaid, and decisions for invoices that were closed.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import reports as R
from tallyback.plans.backtest import Backtest, backtest_of
from tallyback.policy import AUTO, HARDCUT_ORDER, Policy

# ----- hard cuts switched off ---------------------------------------------------------


def hardcut_tradeoffs(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Approvals and late rates of matured invoices for every set of hard cuts switched off.

    Invoices are first summed up by the set of cuts that they fail. Switching off a set lets
    through all invoices that fail no other cut, so each sum counts for every set that holds its own.
    """
    bt = backtest_of(spark, root, policy)
    fails = [F.when(F.col(c) == "Fail", 1 << k).otherwise(0) for k, c in enumerate(HARDCUT_ORDER)]
    passes = bt.policy.decision(F.lit("Pass"), F.col("partner_segmentation"), F.col("client_segmentation"), F.col("is_free_mail")) == AUTO
    checked = bt.hardcuts().where(passes).select("payment_request_id", sum(fails[1:], fails[0]).alias("failed"))
    invoices = R.matured(bt.cohort(), bt.policy).select("payment_request_id", "amount_requested_cent", "dpd30", "dpd60")
    cents = F.col("amount_requested_cent")
    late = [F.sum(F.when(F.col(f"dpd{n}") == 1, cents).otherwise(0)).alias(f"late{n}") for n in (30, 60)]
    sums = checked.join(invoices.hint("merge"), "payment_request_id").groupBy("failed").agg(F.count("*").alias("n"), F.sum(cents).alias("cents"), *late)
    every = F.sequence(F.lit(0), F.lit((1 << len(HARDCUT_ORDER)) - 1))
    holding = F.filter(every, lambda s: s.bitwiseAND(F.col("failed")) == F.col("failed"))
    totals = sums.withColumn("off", F.explode(holding)).groupBy("off").agg(*[F.sum(c).alias(c) for c in ("n", "cents", "late30", "late60")])
    names = F.array_compact(F.array(*[F.when(F.col("off").bitwiseAND(1 << k) > 0, c) for k, c in enumerate(HARDCUT_ORDER)]))
    return spark.range(1).select(F.explode(every).alias("off")).join(totals, "off", "left").select(
        F.array_join(names, ",").alias("switched_off"),
        F.coalesce("n", F.lit(0)).alias("approved_count"),
        E.cents_to_units(F.coalesce("cents", F.lit(0))).alias("approved_amount"),
        E.ratio("late30", "cents").alias("dpd30_rate"),
        E.ratio("late60", "cents").alias("dpd60_rate"),
    )


# ----- intervals -------------------------------------------------------------------------

#: Invoices are resampled in so many lots for each decision, which limits the work at any size.
LOTS = 1 << 14
RESAMPLES = 2_000
SEED = 20220701


def resampled(lots: pd.DataFrame) -> pd.DataFrame:
    """The middle 95 % of the late rates over resamples of one decision's lots."""
    lots = lots.sort_values("lot")
    sums = lots[["cents", "late30", "late60"]].to_numpy(np.float64)
    draw = np.random.default_rng([SEED, zlib.crc32(lots["auto_decision"].iloc[0].encode())])
    totals = np.concatenate([draw.multinomial(len(sums), np.full(len(sums), 1 / len(sums)), size=100) @ sums for _ in range(RESAMPLES // 100)])
    totals = totals[totals[:, 0] != 0]
    found = {"auto_decision": lots["auto_decision"].iloc[0]}
    for k, n in enumerate((30, 60), 1):
        rates = totals[:, k] / totals[:, 0]
        low, high = np.quantile(rates, [0.025, 0.975]) if len(rates) else (None, None)
        found |= {f"dpd{n}_low": low, f"dpd{n}_high": high}
    return pd.DataFrame([found])


def decision_loss_intervals(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Each decision's late rates among matured invoices, by amount, with 95 % intervals.

    An interval is the spread of the rate when as many invoices are drawn anew, with
    replacement. An id's hash puts an invoice in a lot, and lots are drawn, so that invoices
    beyond LOTS cost no more work. The seed is fixed, so a rerun gives the same bounds.
    """
    bt = backtest_of(spark, root, policy)
    rows = bt.report_rows()
    cents = F.col("amount_requested_cent")
    late = [F.sum(F.when(F.col(f"dpd{n}") == 1, cents).otherwise(0)).alias(f"late{n}") for n in (30, 60)]
    lot = F.pmod(F.xxhash64("payment_request_id"), F.lit(LOTS)).alias("lot")
    lots = R.matured(rows, bt.policy).groupBy("auto_decision", lot).agg(F.sum(cents).alias("cents"), *late)
    bounds = lots.groupBy("auto_decision").applyInPandas(
        resampled, "auto_decision string, dpd30_low double, dpd30_high double, dpd60_low double, dpd60_high double"
    )
    rates = R.decision_loss_rates(rows, bt.policy, "amount").join(bounds, "auto_decision")
    bound = [F.when(F.col(f"dpd{n}_rate").isNotNull(), F.col(f"dpd{n}_{side}")).alias(f"dpd{n}_{side}") for n in (30, 60) for side in ("low", "high")]
    return rates.select("auto_decision", "request_count", "dpd30_rate", *bound[:2], "dpd60_rate", *bound[2:])


# ----- payment times ------------------------------------------------------------------------


def payment_time_curves(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """For each pair of segments, the share of invoices still unpaid so many days after the due date.

    An unpaid invoice counts until the clock date and then drops out, without being taken
    as paid or as never paid (the Kaplan-Meier estimate).
    """
    bt = backtest_of(spark, root, policy)
    cell = ["partner_segmentation", "client_segmentation"]
    clock = E.date_literal(bt.policy.as_of_day)
    paid = F.coalesce(E.to_day("paid_at") <= clock, F.lit(False))
    days = F.greatest(F.datediff(F.when(paid, E.to_day("paid_at")).otherwise(clock), "due_date"), F.lit(0))
    invoices = bt.cohort().where(F.col("due_date") <= clock).select("payment_request_id", paid.alias("paid"), days.alias("days_late"))
    for side, key in (("partner", "partner_id"), ("client", "invoiced_customer_id")):
        invoices = invoices.join(bt.segments(side).drop(key), "payment_request_id", "left")
    counts = invoices.groupBy(*cell, "days_late").agg(F.count("*").alias("n"), F.count_if("paid").alias("paid_count"))
    in_order = Window.partitionBy(*cell).orderBy("days_late")
    later = in_order.rowsBetween(0, Window.unboundedFollowing)
    counts = counts.withColumn("at_risk", F.sum("n").over(later)).where("paid_count > 0")
    unpaid = F.product(1 - F.col("paid_count") / F.col("at_risk")).over(in_order)
    return counts.select(*cell, "days_late", "at_risk", "paid_count", unpaid.alias("unpaid_share"))


# ----- closed invoices ------------------------------------------------------------------------


def closed_invoice_decisions(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    """What the policy would have decided on invoices that were later rejected or written off.

    They are chosen as the cohort is, but closed, and judged by what was known before their own day.
    Counts and amounts by outcome are stored as the table ``closed_invoices``.
    """
    bt = Backtest(spark, root, policy, name="closed", closed=True)
    closed_as = F.when(E.is_true("is_approved"), "written off").otherwise("rejected").alias("closed_as")
    rows = bt.cohort().select("payment_request_id", "amount", "amount_requested_cent", closed_as)
    decided = rows.join(bt.decisions().select("payment_request_id", "hardcut_check", "auto_decision").hint("merge"), "payment_request_id")
    totals = decided.groupBy("closed_as", "auto_decision").agg(F.count("*").alias("request_count"), E.cents_to_units(F.sum("amount_requested_cent")).alias("amount"))
    bt.store.save(totals, "closed_invoices")
    return decided.drop("amount_requested_cent")
