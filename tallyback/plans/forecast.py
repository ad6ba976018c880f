"""When open invoices will be paid, learned from the months before.

Each invoice that was open at the start of an earlier month shows how long payment took from
there. Three steps of 30 days each have their own model of the chance that an invoice still
unpaid at the step's start is paid within it, so that later chances are never below earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import versions as V
from tallyback.operators.cohort import COHORT_COLUMNS
from tallyback.plans.portfolio import is_open, monthly_states
from tallyback.sources.store import Store, new_folder, stored
from tallyback.sources.tables import Tables

SNAPSHOT, FIRST_MONTH = dt.date(2022, 7, 1), dt.date(2021, 2, 1)
STEP_DAYS, STEPS = 30, 3
#: Payers whose usual delay is averaged with this many payments of the usual payer.
PRIOR_PAYMENTS = 3
#: Between these values the chances are interpolated: days past due, days since creation of an
#: invoice without a due date, and days past the day on which its payer usually pays.
LATE_KNOTS = range(-70, 211, 10)
AGE_KNOTS = range(0, 241, 30)
USUAL_KNOTS = range(-60, 121, 15)


def hats(value: Column, knots: range) -> Column:
    """Weights of the two knots around a value; all zero for a null value."""
    inside = F.least(F.greatest(value, F.lit(knots[0])), F.lit(knots[-1]))
    weights = [F.greatest(F.lit(0.0), 1 - F.abs(inside - k) / knots.step) for k in knots]
    return F.when(value.isNotNull(), F.array(*weights)).otherwise(F.array_repeat(F.lit(0.0), len(knots)))


def payments(versions: DataFrame) -> DataFrame:
    """The first day on which each paid invoice was known to be paid, its payer and how late it was."""
    first = F.min_by(F.struct("invoiced_customer_id", "due_date", "dbt_valid_from"), "dbt_valid_from").alias("v")
    paid = versions.where(E.is_true("is_paid")).groupBy("payment_request_id").agg(first)
    late = F.datediff("v.dbt_valid_from", "v.due_date")
    return paid.select("payment_request_id", F.col("v.dbt_valid_from").alias("known_paid"), F.col("v.invoiced_customer_id").alias("payer"), late.alias("late"))


def usual_delays(paid: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days past due at which each payer usually paid before each month's start.

    Payments are summed by payer and month first, so a busy payer has no more rows than months.
    """
    month = F.greatest(F.add_months(F.date_trunc("month", "known_paid"), 1), E.date_literal(first))
    known = paid.where("payer is not null and late is not null").groupBy("payer", month.alias("month_start")).agg(F.sum("late").alias("late"), F.count("*").alias("n"))
    order = Window.partitionBy("payer").orderBy("month_start")
    total, count = (F.sum(c).over(order) for c in ("late", "n"))
    runs = known.select("payer", "month_start", (total / (count + PRIOR_PAYMENTS)).alias("usual"), F.lead("month_start").over(order).alias("next"))
    until = F.coalesce(F.add_months("next", -1), E.date_literal(last))
    covered = F.when(F.col("month_start") <= until, F.sequence("month_start", until, F.expr("INTERVAL 1 MONTH")))
    return runs.select("payer", F.explode(covered).alias("month_start"), "usual")


def open_invoices(requests: DataFrame, first: dt.date, snapshot: dt.date) -> DataFrame:
    """Invoices open at each month's start and at the snapshot, with inputs of the models and when they were paid."""
    known = requests.select(*COHORT_COLUMNS).where(F.col("dbt_valid_from") < E.ts_literal(f"{snapshot} 00:00:00"))
    before = monthly_states(known, first, (snapshot - dt.timedelta(days=1)).replace(day=1))
    now = V.current_versions(requests.select(*COHORT_COLUMNS)).withColumn("month_start", E.date_literal(snapshot))
    rows = before.where(F.col("month_start") < E.date_literal(snapshot)).unionByName(now).where(is_open())
    paid = stored(payments(known))
    delays = usual_delays(paid, first, snapshot)
    rows = rows.withColumnRenamed("invoiced_customer_id", "payer").join(delays, ["payer", "month_start"], "left")
    rows = rows.join(paid.select("payment_request_id", "known_paid"), "payment_request_id", "left")
    late, age = F.datediff("month_start", "due_date"), F.datediff("month_start", "created_at")
    inputs = [
        hats(late, LATE_KNOTS),
        hats(F.when(F.col("due_date").isNull(), age), AGE_KNOTS),
        hats(late - F.col("usual"), USUAL_KNOTS),
    ]
    return rows.select(
        "payment_request_id",
        "month_start",
        "amount_requested_cent",
        F.datediff("known_paid", "month_start").alias("paid_after"),
        F.concat(*inputs).alias("inputs"),
    )


def forecast_open_payments(spark: SparkSession, root: str, snapshot: dt.date = SNAPSHOT, first: dt.date = FIRST_MONTH) -> DataFrame:
    """Each open invoice's chance to be paid within 30, 60 and 90 days of the snapshot, a first of a month.

    The models are stored in the shared folder. The table ``expected_payments`` has their paths and
    the amount expected back within each number of days. A step without both outcomes to learn
    from gives every invoice the share of those paid, and one half if there were none.
    """
    rows = stored(open_invoices(Tables(spark, root).requests, first, snapshot)).withColumn("features", array_to_vector("inputs"))
    scored, unpaid, paths = rows.where(F.col("month_start") == E.date_literal(snapshot)), F.lit(1.0), []
    for step in range(STEPS):
        begin, end = STEP_DAYS * step, STEP_DAYS * (step + 1)
        seen = (F.col("month_start") <= E.date_literal(snapshot - dt.timedelta(days=end))) & (F.col("paid_after").isNull() | (F.col("paid_after") >= begin))
        training = rows.where(seen).withColumn("label", F.coalesce(F.col("paid_after") < end, F.lit(False)).cast("double"))
        good, count = training.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
        if 0 < good < count:
            model = LogisticRegression(regParam=1e-4, standardization=False, maxIter=100, probabilityCol="chances").fit(training)
            paths.append(new_folder(spark))
            model.write().save(paths[-1])
            scored = model.transform(scored).withColumn(f"step_{step}", vector_to_array("chances")[1]).drop("chances", "rawPrediction", "prediction")
        else:
            paths.append(None)
            scored = scored.withColumn(f"step_{step}", F.lit((good + 1) / (count + 2)))
        unpaid = unpaid * (1 - F.col(f"step_{step}"))
        scored = scored.withColumn(f"paid_{end}", 1 - unpaid)
    chances = [f"paid_{STEP_DAYS * (step + 1)}" for step in range(STEPS)]
    result = stored(scored.select("payment_request_id", "amount_requested_cent", *chances))
    amounts = result.agg(*[F.coalesce(F.sum(F.col(c) * F.col("amount_requested_cent")), F.lit(0.0)) for c in chances]).first()
    report = [(STEP_DAYS * (k + 1), amount / 100, path) for k, (amount, path) in enumerate(zip(amounts, paths, strict=True))]
    Store(spark, root).save(spark.createDataFrame(report, "days int, expected_amount double, model_path string"), "expected_payments")
    return result.select("payment_request_id", *chances)
