"""Named backtest jobs.

Each job takes a session and the folder holding the input Parquet tables and
returns a DataFrame with a fixed set of columns.  Jobs that build stages store
them in the shared store (see :mod:`tallyback.sources.store`) and return the
stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import cohort as C
from tallyback.operators import decision as D
from tallyback.operators import reports as R
from tallyback.operators.versions import current_versions
from tallyback.plans.backtest import Backtest, WrittenCrediting, backtest_of
from tallyback.policy import Policy

LABELS = ["dpd30", "dpd60", "dpd90", "dpc60", "dpc90", "dpc120"]


# ----- cohort ---------------------------------------------------------------


def build_cohort(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Current, unclosed, non-agency invoices of the window with their outcome labels."""
    c = backtest_of(spark, root, policy).cohort()
    return c.select(
        "payment_request_id",
        "partner_id",
        "invoiced_customer_id",
        "payer_email_address",
        "amount",
        "created_at",
        "due_date",
        "is_paid",
        *LABELS,
    )


def label_payment_outcomes(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Outcome labels of every invoice's current version at the policy clock."""
    bt = backtest_of(spark, root, policy)
    current = current_versions(bt.tables.requests.select(*C.COHORT_COLUMNS))
    return C.with_labels(current, bt.policy).select("payment_request_id", *LABELS)


def agency_payer_exclusions(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Listed agency domains that remove invoices from the window, with counts and amounts."""
    bt = backtest_of(spark, root, policy)
    return C.agency_exclusions(bt.tables.requests, bt.tables.domains, bt.policy)


def free_mail_payer_flags(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Payer domain of each cohort invoice and whether it is a consumer free-mail domain."""
    return backtest_of(spark, root, policy).cohort().select("payment_request_id", "payer_domain", "is_free_mail")


def matured_cohort(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Cohort invoices due at least the maturity period before the clock."""
    bt = backtest_of(spark, root, policy)
    return R.matured(bt.cohort(), bt.policy).select("payment_request_id", "due_date", "amount", "dpd30", "dpd60", "dpd90")


def cohort_volume_by_label(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Cohort amount split by whether the invoice is unpaid 120 days after creation."""
    return R.volume_by_label(backtest_of(spark, root, policy).cohort(), "dpc120")


# ----- partner and client features -------------------------------------------


def partner_state_at_request(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Partner suspension flag and approval policy known before each cohort invoice's day."""
    return backtest_of(spark, root, policy).partner_state()


def _checks(spark, root, policy, side, cols):
    key = "partner_id" if side == "partner" else "invoiced_customer_id"
    return backtest_of(spark, root, policy).checks(side).select("payment_request_id", key, *cols)


EXPOSURE = ["total_requested", "total_approved", "total_outstanding"]
AGING = ["dpc90", "dpc120", "dpc90_rate", "dpc120_rate"]
DELINQUENCY = ["dpd0_count", "dpd30_count", "dpd60_count", "dpd0_plus_rate", "dpd30_plus_rate", "dpd60_plus_rate"]
TRACK = ["total_requested", "total_approved", "total_approved_count", "dpd30_plus_rate"]


def partner_exposure(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Partner requested, approved and outstanding totals known before each cohort invoice's day."""
    return _checks(spark, root, policy, "partner", EXPOSURE)


def partner_aging(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Partner open balance older than 90 and 120 days, as amounts and shares."""
    return _checks(spark, root, policy, "partner", AGING)


def partner_delinquency(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Counts and balance shares of the partner's open invoices 0, 30 and 60 days past due."""
    return _checks(spark, root, policy, "partner", DELINQUENCY)


def partner_limit(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Partner credit limit of 0 or 50,000 from the delinquency of its open invoices."""
    return _checks(spark, root, policy, "partner", ["limit_with_history"])


def client_exposure(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Paying client's requested, approved and outstanding totals known before each invoice's day."""
    return _checks(spark, root, policy, "client", EXPOSURE)


def client_aging(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Client open balance older than 90 and 120 days, as amounts and shares."""
    return _checks(spark, root, policy, "client", AGING)


def client_delinquency(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Counts and balance shares of the client's open invoices 0, 30 and 60 days past due."""
    return _checks(spark, root, policy, "client", DELINQUENCY)


def client_limit(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Client credit limit of 0 or 50,000, with stricter rate thresholds."""
    return _checks(spark, root, policy, "client", ["limit_with_history"])


def partner_track_record(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Partner's seasoned history known 65 days before each cohort invoice."""
    return backtest_of(spark, root, policy).track("partner").select("payment_request_id", "partner_id", *TRACK)


def client_track_record(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Client's seasoned history known 60 days before each cohort invoice."""
    return backtest_of(spark, root, policy).track("client").select("payment_request_id", "invoiced_customer_id", *TRACK)


def partner_segment(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Whether the partner has history, and its risk segment."""
    return backtest_of(spark, root, policy).segments("partner")


def client_segment(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Whether the client has history, and its risk segment."""
    return backtest_of(spark, root, policy).segments("client")


def segment_by_approved_count(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Both segments with history meaning more than two approved invoices."""
    bt = backtest_of(spark, root, policy)
    p = bt.segments("partner", basis="count").select("payment_request_id", "partner_segmentation")
    c = bt.segments("client", basis="count").select("payment_request_id", "client_segmentation")
    return p.join(c, "payment_request_id")


# ----- decisions ---------------------------------------------------------------


def all_rules_features(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """The 31-column feature table per cohort invoice."""
    return backtest_of(spark, root, policy).all_rules()


CHECKS = [
    "partner_suspended_check",
    "current_dpc90_rate_check_client",
    "current_dpc120_rate_check_client",
    "current_dpc90_rate_check_partner",
    "current_dpc120_rate_check_partner",
    "partner_always_manual_check",
    "partner_has_history_check",
    "client_has_history_check",
]


def hardcut_checks(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Independent pass/fail checks and the first failing hard cut per cohort invoice."""
    return backtest_of(spark, root, policy).hardcuts().select("payment_request_id", *CHECKS, "hardcut_check")


def final_decision(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Automatic approval or manual review for each cohort invoice."""
    return backtest_of(spark, root, policy).decisions().select(
        "payment_request_id", "hardcut_check", "partner_segmentation", "client_segmentation", "auto_decision"
    )


def decision_outcomes(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Volume (id weight) and count by decision and 30-day late outcome."""
    return backtest_of(spark, root, policy).decision_outcomes("id")


def decision_loss_rates(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Per decision, id-weighted 30- and 60-day late rates of matured invoices."""
    return backtest_of(spark, root, policy).decision_loss_rates("id")


def decision_outcomes_by_amount(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Volume (amount weight) and count by decision and 30-day late outcome."""
    return backtest_of(spark, root, policy).decision_outcomes("amount")


def decision_loss_rates_by_amount(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Per decision, amount-weighted 30- and 60-day late rates of matured invoices."""
    return backtest_of(spark, root, policy).decision_loss_rates("amount")


def policy_backtest_run(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Run and store every stage; return the id-weighted loss report."""
    return backtest_of(spark, root, policy).run_all()["decision_loss_rates"]


def hardcut_report(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Per hard-cut outcome: count, volume, late and unpaid amounts and rates."""
    bt = backtest_of(spark, root, policy)
    labels = bt.cohort().select(
        "payment_request_id", "amount_requested_cent", "is_paid", "dpd60", "dpd90", "dpc120"
    )
    rows = bt.hardcuts().select("payment_request_id", "hardcut_check").join(labels.hint("merge"), "payment_request_id")
    return R.hardcut_report(rows)


def segment_matrix_counts(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Invoices per segment pair, with hard-cut passes and automatic approvals."""
    bt = backtest_of(spark, root, policy)
    rows = bt.decisions().select(
        "payment_request_id", "partner_segmentation", "client_segmentation", "hardcut_check", "auto_decision"
    ).join(bt.cohort().select("payment_request_id", "amount_requested_cent").hint("merge"), "payment_request_id")
    return R.segment_matrix(rows)


def cohort_partner_summary(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """Per partner: cohort invoices, automatic approvals and their 30-day late share."""
    bt = backtest_of(spark, root, policy)
    rows = bt.cohort().select("payment_request_id", "partner_id", "amount_requested_cent", "dpd30").join(
        bt.decisions().select("payment_request_id", "auto_decision").hint("merge"), "payment_request_id"
    )
    return R.partner_summary(rows)


def stage_coverage(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """How many cohort invoices each early stage found data for."""
    bt = backtest_of(spark, root, policy)
    parts = [
        bt.cohort().agg(F.lit("cohort").alias("stage"), F.count_distinct("payment_request_id").alias("requests")),
        bt.partner_state()
        .where(F.col("dbt_valid_from").isNotNull())
        .agg(F.lit("partner_state").alias("stage"), F.count_distinct("payment_request_id").alias("requests")),
        bt.checks("partner")
        .where(F.col("total_requested").isNotNull())
        .agg(F.lit("partner_exposure").alias("stage"), F.count_distinct("payment_request_id").alias("requests")),
        bt.checks("client")
        .where(F.col("total_requested").isNotNull())
        .agg(F.lit("client_exposure").alias("stage"), F.count_distinct("payment_request_id").alias("requests")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def single_partner_exposure(
    spark: SparkSession, root: str, policy: Policy | Backtest | None = None, partner_id: int = 1001
) -> DataFrame:
    """Exposure totals of one partner's cohort invoices, on each invoice's day."""
    whole = backtest_of(spark, root, policy)
    of_partner = F.col("partner_id") == F.lit(partner_id)
    requests = whole.tables.requests
    # An invoice can change partner, so its current version is chosen among all of its versions.
    own = requests.join(requests.where(of_partner).select("payment_request_id").distinct(), "payment_request_id", "left_semi")
    bt = Backtest(spark, root, whole.policy, requests=own, name=f"partner-{partner_id}")
    return partner_exposure(spark, root, bt).where(of_partner)


def model_score_cut(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """The dormant model-score hard cut after all other hard cuts."""
    bt = backtest_of(spark, root, policy)
    h = bt.hardcuts().select("payment_request_id", "hardcut_check", "model_probability")
    return D.with_model_cut(h, bt.policy).select("payment_request_id", "model_probability", "hardcut_check_with_model")


def approval_override(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """The dormant partner override on top of the final decision."""
    bt = backtest_of(spark, root, policy)
    rows = bt.decisions().select("payment_request_id", "auto_decision").join(
        bt.partner_state().select("payment_request_id", "is_suspended", "payment_request_approval_policy").hint("merge"),
        "payment_request_id",
        "left",
    )
    return D.with_override(rows, bt.policy).select("payment_request_id", "auto_decision", "decision_with_override")


def partner_overdraft_check(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> DataFrame:
    """The dormant overdraft hard cut from the partner's last known open balance."""
    bt = backtest_of(spark, root, policy)
    found = D.last_balance(bt.cohort(), bt.tables.balances, bt.policy)
    return found.withColumn(
        "partner_overdraft_check", E.check(F.col("open_balance_usd") > F.lit(bt.policy.overdraft_threshold))
    )


def partner_exposure_global_scope(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    """Partner exposure with each history invoice credited to one cohort invoice only.

    Other cohort invoices of the partner get null totals.
    """
    return partner_exposure(spark, root, WrittenCrediting(spark, root, policy))


def written_crediting_decisions(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    """Decisions with each history invoice credited to one cohort invoice only, as first reported.

    The two outcome reports on these decisions are stored beside them.
    """
    bt = WrittenCrediting(spark, root, policy)
    bt.stage("decision_outcomes", bt.decision_outcomes)
    bt.stage("decision_loss_rates", bt.decision_loss_rates)
    totals = bt.all_rules().select("payment_request_id", "total_outstanding_partner", "total_outstanding_client")
    return totals.join(final_decision(spark, root, bt), "payment_request_id")


#: Columns of the stored decision table.
DECISION_TABLE = [
    "payment_request_id",
    "amount",
    "payer_email_address",
    "due_date",
    *LABELS,
    "model_probability",
    *CHECKS,
    "partner_has_history",
    "client_has_history",
    "partner_segmentation",
    "client_segmentation",
    "hardcut_check",
    "auto_decision",
]


def daily_backtest_refresh(spark: SparkSession, root: str, as_of: dt.date | None = None, policy: Policy | None = None) -> DataFrame:
    """Rebuild the nine stage tables under their own names; return the stored decision table.

    Labels are as of the day of the run in UTC, taken once, unless a date is given. Any
    session can read the tables with ``Store(spark, root).load(name)``, and each keeps its
    last complete version while it is replaced.
    """
    day = as_of or dt.datetime.now(dt.timezone.utc).date()
    bt = Backtest(spark, root, (policy or Policy()).replace(as_of=day.isoformat()), name="")
    bt.decisions()
    return bt.store.load("final_decision").select(*DECISION_TABLE)
