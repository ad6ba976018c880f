"""Partner state, rule checks, hard cuts and the final decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators.asof import asof_lookup
from tallyback.policy import AUTO, HARDCUT_ORDER, MANUAL, Policy

STATE_COLUMNS = ["is_suspended", "payment_request_approval_policy", "dbt_valid_from", "dbt_valid_to"]
# Tie-break after (dbt_valid_from, open last, dbt_valid_to) between versions of one partner.
PARTNER_TIE_BREAK = ("is_suspended", "payment_request_approval_policy", "partner_name", "created_at")


def partner_state(cohort: DataFrame, partners: DataFrame, policy: Policy) -> DataFrame:
    """Suspension flag and approval policy of each cohort invoice's partner, known before its day.

    A partner version is visible on day ``D`` when both its start and the
    partner's creation fall on a calendar day before ``D``; the visible version
    with the latest start wins.  A last version that has ended stays visible.
    """
    vt = F.col("dbt_valid_to")
    order = [F.col("dbt_valid_from"), vt.isNull(), vt, *[F.col(c) for c in PARTNER_TIE_BREAK]]
    activation = F.date_add(F.greatest(E.to_day("dbt_valid_from"), E.to_day("created_at")), 1)
    req = cohort.select("payment_request_id", "partner_id", E.to_day("created_at").alias("day"))
    state = asof_lookup(req, partners, "partner_id", activation, order, STATE_COLUMNS, policy.start_day, policy.end_day)
    return req.join(state, ["partner_id", "day"], "left").select("payment_request_id", "partner_id", *STATE_COLUMNS)


def last_balance(cohort: DataFrame, balances: DataFrame, policy: Policy) -> DataFrame:
    """The partner's open balance from its latest month end strictly before the invoice's day."""
    order = [F.col("balance_date"), F.col("open_balance_usd")]
    activation = F.date_add(F.col("balance_date"), 1)
    req = cohort.select("payment_request_id", "partner_id", E.to_day("created_at").alias("day"))
    found = asof_lookup(
        req, balances, "partner_id", activation, order, ["balance_date", "open_balance_usd"], policy.start_day, policy.end_day
    )
    return req.join(found, ["partner_id", "day"], "left").select(
        "payment_request_id", "partner_id", "balance_date", "open_balance_usd"
    )


def check_expressions(policy: Policy) -> dict[str, Column]:
    """The independent Pass/Fail checks as column expressions; a null input passes."""
    return {
        "current_dpc90_rate_check_client": E.check(F.col("dpc90_rate_client") > F.lit(policy.client_dpc90_max)),
        "current_dpc120_rate_check_client": E.check(F.col("dpc120_rate_client") > F.lit(policy.client_dpc120_max)),
        "current_dpc90_rate_check_partner": E.check(F.col("dpc90_rate_partner") > F.lit(policy.partner_dpc90_max)),
        "current_dpc120_rate_check_partner": E.check(F.col("dpc120_rate_partner") > F.lit(policy.partner_dpc120_max)),
        "partner_always_manual_check": E.check(
            F.col("payment_request_approval_policy") == F.lit(policy.manual_policy_value)
        ),
        "partner_suspended_check": E.check(F.col("is_suspended") == F.lit(True)),
        "partner_has_history_check": E.check(F.col("partner_has_history") == F.lit(False)),
        "client_has_history_check": E.check(F.col("client_has_history") == F.lit(False)),
    }


def rule_checks(features: DataFrame, policy: Policy) -> DataFrame:
    """The independent Pass/Fail checks as columns of ``features``."""
    return features.withColumns(check_expressions(policy))


def first_failed(checks: dict[str, Column] | None = None, order: tuple[str, ...] = HARDCUT_ORDER) -> Column:
    """Name of the first failing check in ``order``, else 'Pass'; checks are columns unless given."""
    failed = [F.when((checks[name] if checks else F.col(name)) == "Fail", F.lit(name)) for name in order]
    return F.coalesce(*failed, F.lit("Pass"))


def with_model_cut(df: DataFrame, policy: Policy) -> DataFrame:
    """The dormant last hard cut: a passing invoice scored above the threshold fails."""
    cut = (
        F.when(F.col("hardcut_check") != F.lit("Pass"), F.col("hardcut_check"))
        .when(F.col("model_probability") > F.lit(policy.model_threshold), F.lit("Model_cut_Fail"))
        .otherwise(F.lit("Pass"))
    )
    return df.withColumn("hardcut_check_with_model", cut)


def with_override(df: DataFrame, policy: Policy) -> DataFrame:
    """The dormant partner override: suspended partners go to review, auto-approval partners pass."""
    decided = (
        F.when(F.col("is_suspended") == F.lit(True), F.lit(MANUAL))
        .when(F.col("payment_request_approval_policy") == F.lit(policy.auto_policy_value), F.lit(AUTO))
        .otherwise(F.col("auto_decision"))
    )
    return df.withColumn("decision_with_override", decided)
