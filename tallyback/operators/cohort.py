"""The cohort of invoices to decide, and their outcome labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators.groups import spread
from tallyback.operators.versions import current_versions
from tallyback.policy import Policy

#: What a cohort invoice needs of its current version.
COHORT_COLUMNS = (
    "payment_request_id",
    "partner_id",
    "invoiced_customer_id",
    "payer_email_address",
    "amount_requested_cent",
    "created_at",
    "due_date",
    "paid_at",
    "is_approved",
    "is_paid",
    "is_closed",
    "dbt_valid_from",
    "dbt_valid_to",
)


def listed_domains(domains: DataFrame, list_name: str) -> DataFrame:
    """Distinct domains of one list."""
    return domains.where(F.col("list_name") == F.lit(list_name)).select("domain").distinct()


def current_in_window(versions: DataFrame, policy: Policy, closed: bool = False) -> DataFrame:
    """Invoices whose current version is unclosed, or else ``closed``, and was created in the policy's window.

    The scan keeps open versions only. One shuffle brings those of an invoice together, and the latest decides.
    """
    state = E.is_true("is_closed") if closed else E.is_false("is_closed")
    wanted = state & created_between(policy.cohort_start, policy.cohort_end)
    opened = versions.select(*COHORT_COLUMNS).where("dbt_valid_to is null and payment_request_id is not null")
    return current_versions(spread(opened, "payment_request_id")).where(wanted)


def with_labels(df: DataFrame, policy: Policy) -> DataFrame:
    """Add the 0/1 outcome labels ``dpdN`` and ``dpcN`` at the policy's clock."""
    clock = E.date_literal(policy.as_of_day)
    labels = {}
    for n in policy.past_due_labels:
        labels[f"dpd{n}"] = E.past_due_label("paid_at", "due_date", clock, n)
    for n in policy.past_creation_labels:
        labels[f"dpc{n}"] = E.past_creation_label("created_at", "is_paid", clock, n)
    return df.withColumns(labels)


def created_between(start: str, end: str) -> Column:
    """Inclusive range on ``created_at``; the last day counts only at midnight."""
    return F.col("created_at").between(E.ts_literal(start), E.ts_literal(end))


def select_cohort(versions: DataFrame, domains: DataFrame, policy: Policy, closed: bool = False) -> DataFrame:
    """Current, unclosed (or ``closed``) invoices created in the window whose payer is not an agency.

    The current version is chosen first, then filtered, so an invoice whose
    open version is closed is left out even if an older version was not.  The
    payer domain is matched exactly against the excluded list; a null email or
    one without '@' has no domain and stays.
    """
    kept = current_in_window(versions, policy, closed).withColumn("payer_domain", E.email_domain("payer_email_address"))
    excluded = listed_domains(domains, policy.excluded_list)
    kept = kept.join(excluded, kept["payer_domain"] == excluded["domain"], "left_anti")
    return with_labels(kept, policy)


def free_mail_flags(cohort: DataFrame, domains: DataFrame, policy: Policy) -> DataFrame:
    """Payer domain and whether, lower-cased, it is on the free-mail list."""
    free = listed_domains(domains, policy.free_mail_list).select(F.col("domain").alias("_free"), F.lit(True).alias("_hit"))
    flagged = cohort.join(free, F.lower(cohort["payer_domain"]) == free["_free"], "left")
    return flagged.withColumn("is_free_mail", F.coalesce(F.col("_hit"), F.lit(False))).drop("_free", "_hit")


def agency_exclusions(versions: DataFrame, domains: DataFrame, policy: Policy) -> DataFrame:
    """Which listed agency domains remove invoices from the window, with counts and amounts."""
    window = current_in_window(versions, policy).withColumn("payer_domain", E.email_domain("payer_email_address"))
    excluded = listed_domains(domains, policy.excluded_list)
    hit = window.join(excluded, window["payer_domain"] == excluded["domain"], "inner")
    return hit.groupBy("domain").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        E.cents_to_units(F.sum("amount_requested_cent")).alias("amount"),
    )
