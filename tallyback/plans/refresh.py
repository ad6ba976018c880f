"""Daily history sums that follow the change feed instead of being built again.

The sums of partners and clients by day are stored once, from the invoice table. After that each
refresh reads the invoices that new changes touch, takes away what their versions gave before
and adds what they give now. A change that arrives late moves the sums of past days as well.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import history as H
from tallyback.operators.groups import spread
from tallyback.plans.streams import APPLY_REQUEST_CHANGES_SQL, LAST_DAY, merged_versions
from tallyback.policy import Policy
from tallyback.sources.parts import PART, PartedTable
from tallyback.sources.store import Store
from tallyback.sources.tables import Tables
from tallyback.streaming import changes as CH

#: Days that no invoice's history lies outside of.
FIRST, LAST = dt.date(1900, 1, 1), dt.date(9000, 1, 1)
#: Refreshes whose corrections are kept apart before all sums are put together again.
MOST_PARTS = 32
#: What a version's part in the sums depends on.
SUMMED = (
    "payment_request_id",
    "side",
    "entity",
    "start_c",
    "end_c",
    "amount_requested_cent",
    "created_at",
    "due_date",
    "paid_at",
    "is_approved",
    "is_paid",
    "is_closed",
)


def specs_of(policy: Policy) -> list[H.Spec]:
    return [H.exposure_spec(policy), H.track_spec(policy)]


def day_sums(versions: DataFrame, policy: Policy) -> DataFrame:
    """What the versions change in each measure by side, entity and day, over all days."""
    return H.daily_sums(H.visible_versions(versions, LAST), specs_of(policy), FIRST, LAST)


def moving(sums: DataFrame, names: list[str]) -> DataFrame:
    """The sums without days on which nothing changes."""
    return sums.where(functools.reduce(operator.or_, [F.col(n) != 0 for n in names]))


def totals(sums: DataFrame, names: list[str]) -> DataFrame:
    """Sums and corrections put together, without days on which nothing changes."""
    return moving(sums.groupBy("side", "entity", "day").agg(*[F.sum(n).alias(n) for n in names]), names)


def correction(versions: DataFrame, mark: int, policy: Policy) -> DataFrame:
    """How the changes of all batches after ``mark`` move the sums; ``versions`` is the merged table.

    One shuffle of the changed invoices serves their versions before and after. Most versions count
    as they did before, so these are left out before anything is summed by day.
    """
    rows = spread(versions.where(F.col("touched") > mark), "payment_request_id")
    before = CH.with_ends(rows.where(F.coalesce(F.col("batch") <= mark, F.lit(True))).withColumn(PART, F.lit(0)))
    now, then = (H.visible_versions(v, LAST, dealt=True).select(*SUMMED) for v in (rows, before))
    both = now.withColumn("times", F.lit(1)).union(then.withColumn("times", F.lit(-1)))
    moved = both.groupBy(*SUMMED).agg(F.sum("times").alias("times")).where("times != 0")
    specs = specs_of(policy)
    return moving(H.daily_sums(moved, specs, FIRST, LAST), H.measure_names(specs))


def refreshed_days(spark: SparkSession, root: str, files_per_trigger: int | None = None, policy: Policy | None = None) -> DataFrame:
    """The stored daily sums, brought up to date with every change received so far.

    They are stored once for each set of the policy's lags and day limits. Their table remembers
    the last batch of changes it has, so a refresh that stopped is made again, and none counts twice.
    """
    policy = policy or Policy()
    shape = (policy.aging_days, policy.delinquency_days, policy.partner_track_lag, policy.client_track_lag, policy.track_late_days)
    store, requests = Store(spark, root), Tables(spark, root).requests
    table = PartedTable(store, f"history_day_sums-{hashlib.sha256(repr(shape).encode()).hexdigest()[:12]}")
    start = day_sums(requests, policy)
    if not table.exists():
        table.replace(start.withColumn(PART, F.lit(0)), mark=-1, dealt=True)
    merged_versions(spark, root, files_per_trigger)
    merged = PartedTable(store, "request_versions")
    latest = merged.mark()
    if latest > table.mark():
        versions = merged.read(CH.merged_schema(requests)).drop("known_at")
        moved, parts = correction(versions, table.mark(), policy), table.folders()
        if len(parts) < MOST_PARTS:
            number = max(parts, default=-1) + 1
            table.replace(moved.withColumn(PART, F.lit(number)), [number], mark=latest, dealt=True)
        else:
            whole = totals(table.read(start.schema).union(moved), H.measure_names(specs_of(policy)))
            table.replace(whole.withColumn(PART, F.lit(0)), mark=latest, dealt=True)
    return table.read(start.schema)


def refreshed_exposure(spark: SparkSession, root: str, files_per_trigger: int | None = None, day: dt.date = LAST_DAY) -> DataFrame:
    """Each partner's and client's invoice totals as known before a day, after all changes so far.

    ``over_90_days`` is what open invoices created more than 90 days earlier hold, and
    ``late_count`` counts open invoices at least 30 days past due.
    """
    sums = refreshed_days(spark, root, files_per_trigger).where(F.col("day") <= E.date_literal(day))
    names = ("x_n", "x_req", "x_appr", "x_open", "x_dpc90", "x_dpd30_n")
    now = sums.groupBy("side", F.col("entity").alias("entity_id")).agg(*[F.sum(n).alias(n) for n in names]).where("x_n > 0")
    return now.select(
        "side",
        "entity_id",
        F.col("x_n").alias("invoice_count"),
        E.cents_to_units("x_req").alias("total_requested"),
        E.cents_to_units("x_appr").alias("total_approved"),
        E.cents_to_units("x_open").alias("total_outstanding"),
        E.cents_to_units("x_dpc90").alias("over_90_days"),
        F.col("x_dpd30_n").alias("late_count"),
    )


REFRESHED_EXPOSURE_SQL = f"""
WITH merged AS ({APPLY_REQUEST_CHANGES_SQL}),
known AS (SELECT * FROM merged WHERE CAST(dbt_valid_from AS DATE) < DATE '{LAST_DAY}' AND CAST(created_at AS DATE) < DATE '{LAST_DAY}'),
sides AS (
  SELECT 'partner' AS side, partner_id AS entity_id, * FROM known
  UNION ALL SELECT 'client', invoiced_customer_id, * FROM known),
latest AS (
  SELECT *, approved AND NOT coalesce(is_paid, true) AS open FROM (
    SELECT *, coalesce(is_approved, false) AND NOT coalesce(is_closed, true) AS approved FROM sides WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, entity_id, payment_request_id ORDER BY dbt_valid_from DESC,
      dbt_valid_to IS NULL DESC, dbt_valid_to DESC, is_closed DESC NULLS LAST, is_approved DESC NULLS LAST,
      is_paid DESC NULLS LAST, paid_at DESC NULLS LAST, due_date DESC NULLS LAST, amount_requested_cent DESC, created_at DESC) = 1))
SELECT side, entity_id, count(*) AS invoice_count, sum(amount_requested_cent) / 100 AS total_requested,
  coalesce(sum(amount_requested_cent) FILTER (WHERE approved), 0) / 100 AS total_approved,
  coalesce(sum(amount_requested_cent) FILTER (WHERE open), 0) / 100 AS total_outstanding,
  coalesce(sum(amount_requested_cent) FILTER (WHERE open AND date_diff('day', CAST(created_at AS DATE), DATE '{LAST_DAY}') > 90), 0) / 100 AS over_90_days,
  count(*) FILTER (WHERE open AND date_diff('day', due_date, coalesce(CAST(paid_at AS DATE), DATE '{LAST_DAY}')) >= 30) AS late_count
FROM latest GROUP BY side, entity_id"""
