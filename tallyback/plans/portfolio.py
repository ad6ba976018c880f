"""Jobs on the invoice book beyond the approval policy.

How open invoices roll from one past-due bucket to the next, who would still be approved if
the credit limit were in force, which clients share payer addresses, and a model of late
payment that uses only what was known before each invoice.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import versions as V
from tallyback.operators.cohort import COHORT_COLUMNS
from tallyback.operators.components import components
from tallyback.operators.groups import spread
from tallyback.plans.backtest import Backtest, backtest_of
from tallyback.policy import AUTO, BUCKETS, MANUAL, NO_HISTORY, Policy
from tallyback.sources.store import new_folder, stored
from tallyback.sources.tables import Tables

ROLL_START, ROLL_END = dt.date(2021, 2, 1), dt.date(2022, 6, 1)
TRAINING_END = "2022-03-01 00:00:00"


def is_open() -> Column:
    return E.is_true("is_approved") & E.is_false("is_closed") & E.is_false("is_paid")


# ----- roll rates ------------------------------------------------------------------


def past_due_bucket(day: Column) -> Column:
    """How late an open invoice is on a day."""
    late = F.datediff(day, F.col("due_date"))
    named = F.when(late < 0, "not due").when(late < 30, "0-29").when(late < 60, "30-59").when(late < 90, "60-89").when(late >= 90, "90+")
    return F.coalesce(named, F.lit("no due date"))


def monthly_states(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each invoice's version valid at 00:00 of each first of a month from ``first`` to ``last``.

    A version is repeated for the months it covers, so the table is read once for all months. Before
    that, rows are dealt by invoice, so that only versions are shuffled and not their repeats. Of those
    that cover the same months just the latest goes on, so an invoice with very many doesn't fill a task.
    """
    start, end = E.date_literal(first), E.date_literal(last)
    known = versions.select(*COHORT_COLUMNS).where(
        (F.col("dbt_valid_from") <= E.ts_literal(f"{last} 00:00:00"))
        & (F.col("dbt_valid_to").isNull() | (F.col("dbt_valid_to") > E.ts_literal(f"{first} 00:00:00")))
    )
    begun = F.to_date(F.date_trunc("month", "dbt_valid_from"))
    begun = F.when(F.col("dbt_valid_from") > begun.cast("timestamp_ntz"), F.add_months(begun, 1)).otherwise(begun)
    ended = F.to_date(F.date_trunc("month", F.col("dbt_valid_to") - F.expr("INTERVAL 1 MICROSECOND")))
    low, high = F.greatest(begun, start), F.least(F.coalesce(ended, end), end)
    covering = known.withColumns({"_low": low, "_high": high}).where("_low <= _high")
    latest = spread(V.latest_per_key(covering, ["payment_request_id", "_low", "_high"]), "payment_request_id")
    months = F.explode(F.sequence("_low", "_high", F.expr("INTERVAL 1 MONTH")))
    return V.latest_per_key(latest.withColumn("month_start", months).drop("_low", "_high"), ["payment_request_id", "month_start"])


def delinquency_roll_rates(spark: SparkSession, root: str, first: dt.date = ROLL_START, last: dt.date = ROLL_END) -> DataFrame:
    """Open invoices by past-due bucket at each month's start, and where they are a month later."""
    after = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    bucket = F.when(is_open(), past_due_bucket(F.col("month_start")))
    outcome = F.when(E.is_true("is_paid"), "paid").when(E.is_true("is_closed"), "closed").otherwise(F.coalesce(bucket, F.lit("other")))
    order = Window.partitionBy("payment_request_id").orderBy("month_start")
    rows = monthly_states(Tables(spark, root).requests, first, after).select(
        "month_start", "amount_requested_cent", bucket.alias("from_bucket"), outcome.alias("outcome"), "payment_request_id"
    )
    rows = rows.withColumn("next", F.lead(F.struct("month_start", "outcome")).over(order))
    follows = F.col("next.month_start") == F.add_months("month_start", 1)
    rows = rows.withColumn("to_bucket", F.when(follows, F.col("next.outcome")).otherwise("other"))
    rows = rows.where(F.col("from_bucket").isNotNull() & (F.col("month_start") <= E.date_literal(last)))
    totals = rows.groupBy("month_start", "from_bucket", "to_bucket").agg(
        F.count("*").alias("request_count"), F.sum("amount_requested_cent").alias("cents")
    )
    whole = F.sum("cents").over(Window.partitionBy("month_start", "from_bucket"))
    return totals.select(
        "month_start", "from_bucket", "to_bucket", "request_count", E.cents_to_units("cents").alias("amount"), E.ratio("cents", whole).alias("roll_rate")
    )


# ----- credit limit in force -----------------------------------------------------------


def replay_limits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through sorted approvals partner by partner, keeping what granted ones still owe.

    Returns those that fit the limit. Only the unpaid ones of one partner are held at a time.
    """
    partner, owed, open_cents = None, [], 0
    for batch in batches:
        granted = []
        for row in batch.to_pylist():
            if row["partner_id"] != partner:
                partner, owed, open_cents = row["partner_id"], [], 0
            while owed and owed[0][0] <= row["created_at"]:
                open_cents -= heapq.heappop(owed)[1]
            if open_cents + row["cents"] <= row["limit_cents"]:
                granted.append(row["payment_request_id"])
                open_cents += row["cents"]
                if row["paid_at"] is not None:
                    heapq.heappush(owed, (row["paid_at"], row["cents"]))
        yield pa.RecordBatch.from_arrays([pa.array(granted, pa.int64())], ["payment_request_id"])


def open_before(rows: DataFrame) -> DataFrame:
    """What each partner's granted invoices still owed just before each invoice, as open_cents.

    Running sums of a partner are split by day, so that no task has all rows of a large one.
    """
    unpaid = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("created_at"))
    owed = F.when(F.col("granted") & unpaid, F.col("cents")).otherwise(F.lit(0))
    invoices = rows.select("partner_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), "payment_request_id", owed.alias("change"))
    paid = rows.where("granted and paid_at > created_at")
    payments = paid.select("partner_id", F.col("paid_at").alias("at"), F.lit(0).alias("kind"), "payment_request_id", (-F.col("cents")).alias("change"))
    events = invoices.unionByName(payments).withColumn("day", E.to_day("at"))
    days = Window.partitionBy("partner_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("partner_id", "day").orderBy("at", "kind", "payment_request_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy("partner_id", "day").agg(F.sum("change").alias("change")).select("partner_id", "day", F.sum("change").over(days).alias("earlier"))
    summed = events.withColumn("same_day", F.sum("change").over(within)).where("kind = 1").join(earlier, ["partner_id", "day"])
    return summed.select("payment_request_id", (F.coalesce("earlier", F.lit(0)) + F.coalesce("same_day", F.lit(0))).alias("open_cents"))


def within_limits(rows: DataFrame) -> DataFrame:
    """Which approved invoices also fit the partner's limit (granted), and open_cents before each invoice.

    Whether one fits depends on each earlier decision, so a partner's approvals are read in
    order, as a sorted stream. Partners whose approvals stay within the limit all together are
    left out of that.
    """
    approvals = rows.where("approved").select("payment_request_id", "partner_id", "created_at", "paid_at", "cents", "limit_cents")
    most = approvals.groupBy("partner_id").agg(F.sum(F.greatest("cents", F.lit(0))).alias("most"), F.min("limit_cents").alias("least"))
    tight = approvals.join(most.where("most > least").select("partner_id"), "partner_id", "left_semi")
    ordered = tight.repartition("partner_id").sortWithinPartitions("partner_id", "created_at", "payment_request_id")
    granted = ordered.mapInArrow(replay_limits, "payment_request_id long")
    refused = tight.select("payment_request_id").join(granted, "payment_request_id", "left_anti").withColumn("refused", F.lit(True))
    decided = rows.join(refused, "payment_request_id", "left").withColumn("granted", F.col("approved") & F.col("refused").isNull())
    decided = stored(decided.drop("refused"))
    return decided.join(open_before(decided), "payment_request_id")


def limit_enforced_replay(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Decisions if an approval also had to fit the partner's credit limit.

    An invoice is approved only if it and the partner's approved, still unpaid ones stay within
    the limit.
    """
    bt = backtest_of(spark, root, policy)
    invoices = bt.cohort().select("payment_request_id", "partner_id", "created_at", "paid_at", F.col("amount_requested_cent").alias("cents"))
    decided = bt.decisions().select("payment_request_id", "auto_decision")
    limits = bt.checks("partner").select("payment_request_id", "limit_with_history")
    rows = invoices.join(decided, "payment_request_id").join(limits, "payment_request_id")
    rows = stored(rows.withColumn("approved", F.col("auto_decision") == AUTO).withColumn("limit_cents", F.col("limit_with_history") * 100))
    return within_limits(rows).select(
        "payment_request_id",
        "partner_id",
        "auto_decision",
        "limit_with_history",
        E.cents_to_units("open_cents").alias("open_before"),
        F.when(F.col("granted"), AUTO).otherwise(MANUAL).alias("limited_decision"),
    )


# ----- clients that share payer addresses -------------------------------------------------


def linked_client_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each client's open balance, and that of all clients linked to it by payer addresses.

    An address links every client that used it with the lowest of them, which gives the
    same groups as linking all of its clients with each other.
    """
    requests = Tables(spark, root).requests
    address = F.lower(F.trim("payer_email_address"))
    used = requests.select(F.col("invoiced_customer_id").alias("a"), address.alias("address")).where("a is not null").distinct()
    addressed = used.where(F.contains("address", F.lit("@")))
    lowest = addressed.groupBy("address").agg(F.min("a").alias("b"))
    groups = components(addressed.join(lowest, "address").select("a", "b"))
    open_cents = F.sum(F.when(is_open(), F.col("amount_requested_cent")).otherwise(F.lit(0))).alias("cents")
    balances = V.current_versions(requests.select(*COHORT_COLUMNS)).groupBy(F.col("invoiced_customer_id").alias("a")).agg(open_cents)
    clients = used.select("a").distinct().join(groups.withColumnRenamed("node", "a"), "a", "left").join(balances, "a", "left")
    clients = clients.select("a", F.coalesce("component", "a").alias("group_id"), F.coalesce("cents", F.lit(0)).alias("cents"))
    totals = clients.groupBy("group_id").agg(F.count("*").alias("group_size"), F.sum("cents").alias("group_cents"))
    return clients.join(totals, "group_id").select(
        F.col("a").alias("invoiced_customer_id"),
        "group_id",
        "group_size",
        E.cents_to_units("cents").alias("total_outstanding"),
        E.cents_to_units("group_cents").alias("group_outstanding"),
    )


# ----- late-payment model ---------------------------------------------------------------------


def late_payment_features(bt: Backtest) -> tuple[DataFrame, list[str]]:
    """What was known before each cohort invoice, as numbers, and the names of these columns."""

    def amount(c: str) -> Column:
        value = F.coalesce(F.col(c), F.lit(0.0))
        return F.signum(value) * F.log1p(F.abs(value))

    rules, cohort = bt.all_rules(), bt.cohort().select("payment_request_id", "is_free_mail")
    term = F.datediff("due_date", E.to_day("created_at"))
    columns = {
        "log_amount": amount("amount"),
        "term": F.greatest(F.least(F.coalesce(term, F.lit(30)), F.lit(365)), F.lit(-365)).cast("double"),
        "no_term": term.isNull().cast("double"),
        "suspended": E.is_true("is_suspended").cast("double"),
        "manual_policy": F.coalesce((F.col("payment_request_approval_policy") == bt.policy.manual_policy_value).cast("double"), F.lit(0.0)),
        "free_mail": E.is_true("is_free_mail").cast("double"),
    }
    for side in ("partner", "client"):
        columns |= {f"{c}_{side}": amount(f"{c}_{side}") for c in ("total_requested", "total_approved", "total_outstanding")}
        for c in (f"dpc90_rate_{side}", f"dpc120_rate_{side}"):
            columns[c] = F.coalesce(F.least(F.greatest(c, F.lit(-1.0)), F.lit(2.0)), F.lit(0.0))
        for k, segment in enumerate((NO_HISTORY, *BUCKETS)):
            columns[f"{side}_{k}"] = F.coalesce((F.col(f"{side}_segmentation") == segment).cast("double"), F.lit(0.0))
    known = [c.alias(f"x_{n}") for n, c in columns.items()]
    rows = rules.join(cohort, "payment_request_id").select("payment_request_id", "created_at", "due_date", "dpd30", *known)
    return rows, [f"x_{n}" for n in columns]


def log_loss(rows: DataFrame) -> float | None:
    chance = F.when(F.col("dpd30") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return rows.agg(F.avg(-F.log(chance))).first()[0]


def train_late_payment_model(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Each cohort invoice's chance to be paid 30 days late, learned from the older, matured ones.

    The fitted pipeline is stored in the shared folder, and its log loss on training rows and on
    later matured ones as the table ``late_payment_model``, with the pipeline's path. Without both
    outcomes to learn from, every invoice gets the share of late ones among the training rows.
    """
    bt = backtest_of(spark, root, policy)
    rows, inputs = late_payment_features(bt)
    mature = F.coalesce(F.col("due_date") <= F.date_sub(E.date_literal(bt.policy.as_of_day), bt.policy.maturity_days), F.lit(False))
    rows = stored(rows.withColumn("mature", mature).withColumn("in_training", mature & (F.col("created_at") < E.ts_literal(TRAINING_END))))
    training = rows.where("in_training")
    late, count = training.agg(F.sum("dpd30"), F.count("*")).first()
    path = None
    if late and late < count:
        steps = [VectorAssembler(inputCols=inputs, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features")]
        model = Pipeline(stages=[*steps, LogisticRegression(labelCol="dpd30", regParam=1e-4, maxIter=200)]).fit(training)
        path = new_folder(spark)
        model.write().save(path)
        chance = vector_to_array("probability")[1]
        scored = model.transform(rows).withColumn("probability", chance)
    else:
        scored = rows.withColumn("probability", F.lit(((late or 0) + 1) / (count + 2)))
    edge = 1e-9
    inside = F.least(F.greatest("probability", F.lit(edge)), F.lit(1 - edge)).alias("probability")
    scored = stored(scored.select("payment_request_id", "in_training", "mature", "dpd30", inside))
    report = [(path, log_loss(scored.where("in_training")), log_loss(scored.where("mature and not in_training")))]
    bt.store.save(spark.createDataFrame(report, "path string, training_log_loss double, later_log_loss double"), "late_payment_model")
    return scored.select("payment_request_id", "in_training", "probability")
