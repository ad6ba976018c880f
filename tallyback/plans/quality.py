"""Data-quality jobs over the versioned tables and the score feed.

These jobs show what the backtest's inputs look like before any policy runs:
the current and as-of state of every invoice, broken version histories,
invoices that reach the point-in-time features late, partners without a
record, and problems in the model score feed.  Each job takes a session and
the folder of input tables.  The SQL constants beside them state the same
results for DuckDB over the tables registered under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import scores as SC
from tallyback.operators import versions as V
from tallyback.operators.cohort import COHORT_COLUMNS
from tallyback.operators.sequence import sequence_within
from tallyback.sources.schemas import REQUIRED_NOT_NULL
from tallyback.sources.store import Store
from tallyback.sources.tables import Tables, read_table

REQUEST_COLUMNS = [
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
    "description",
]

# The columns that pick an invoice's latest version where its text is not needed.
SLIM_COLUMNS = ["payment_request_id", "partner_id", "amount_requested_cent", "created_at", "dbt_valid_from", "dbt_valid_to"]

DEFAULT_AS_OF = dt.datetime(2022, 3, 31)


def current_request_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's open version, the latest if several; invoices without one are absent."""
    return V.current_versions(Tables(spark, root).requests).select(*REQUEST_COLUMNS)


def request_state_as_of(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every invoice as it stood at ``at``: the latest version valid at that moment."""
    state = V.state_as_of(Tables(spark, root).requests.select(*COHORT_COLUMNS), E.ts_literal(at))
    return state.select(
        "payment_request_id",
        "partner_id",
        "invoiced_customer_id",
        "amount_requested_cent",
        "created_at",
        "due_date",
        "paid_at",
        "is_approved",
        "is_paid",
        "is_closed",
        "dbt_valid_from",
    )


def request_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Position of each invoice in its partner's history, by creation time then id."""
    latest = V.latest_per_key(
        Tables(spark, root).requests.select("payment_request_id", "partner_id", "created_at", "dbt_valid_from"),
        ["payment_request_id"],
    )
    base = latest.select("payment_request_id", "partner_id", "created_at")
    return sequence_within(base, "partner_id", "created_at", "payment_request_id", "request_seq")


def version_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with no or several open versions, overlaps, gaps or repeated rows."""
    versions = Tables(spark, root).requests
    # Texts run to kilobytes, and only whether they are equal matters.
    return V.chain_audit(versions.withColumn("description", F.sha2("description", 256)), "payment_request_id")


def partner_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Partners with no or several open versions, overlaps, gaps or repeated rows."""
    return V.chain_audit(Tables(spark, root).partners, "partner_id")


def backdated_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices first recorded at least a day after their creation date."""
    first = Tables(spark, root).requests.groupBy("payment_request_id").agg(
        F.min(F.struct("dbt_valid_from", "created_at")).alias("_first")
    )
    out = first.select(
        "payment_request_id",
        F.col("_first.created_at").alias("created_at"),
        F.col("_first.dbt_valid_from").alias("first_valid_from"),
    ).withColumn("days_late", F.datediff(E.to_day("first_valid_from"), E.to_day("created_at")))
    return out.where(F.col("days_late") >= 1)


def orphan_partner_requests(spark: SparkSession, root: str) -> DataFrame:
    """Partners issuing invoices without any partner record, with their volume."""
    t = Tables(spark, root)
    requests = t.requests
    unknown = requests.select("partner_id", "payment_request_id", "created_at").join(
        t.partners.select("partner_id").distinct(), "partner_id", "left_anti"
    )
    orphans = unknown.groupBy("partner_id", "payment_request_id").agg(F.min("created_at").alias("_first"))
    theirs = requests.select(*SLIM_COLUMNS).join(orphans.select("payment_request_id").distinct(), "payment_request_id", "left_semi")
    latest = V.latest_per_key(theirs, ["payment_request_id"]).select("payment_request_id", "amount_requested_cent")
    return (
        orphans.join(latest, "payment_request_id")
        .groupBy("partner_id")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            E.cents_to_units(F.sum("amount_requested_cent")).alias("amount"),
            F.min("_first").alias("first_created_at"),
        )
    )


def latest_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """One score per invoice id, merged into the stored score table.

    The ids scored more than once are stored beside it as ``rescored_ids``.
    """
    feed = Tables(spark, root).scores
    store = Store(spark, root)
    store.save(SC.rescored_ids(feed), "rescored_ids")
    known = store.load("latest_model_scores") if store.has("latest_model_scores") else None
    return store.save(SC.merge_scores(known, feed), "latest_model_scores")


def model_score_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of repeated ids, exact repeats, null or out-of-range scores and unknown invoices."""
    t = Tables(spark, root)
    return SC.score_audit(t.scores, t.requests)


LATEST_BY_FROM = """row_number() OVER (PARTITION BY payment_request_id ORDER BY dbt_valid_from DESC,
    (dbt_valid_to IS NULL) DESC, dbt_valid_to DESC NULLS LAST, partner_id DESC NULLS LAST,
    invoiced_customer_id DESC NULLS LAST, payer_email_address DESC NULLS LAST,
    amount_requested_cent DESC NULLS LAST, created_at DESC NULLS LAST, due_date DESC NULLS LAST,
    paid_at DESC NULLS LAST, is_approved DESC NULLS LAST, is_paid DESC NULLS LAST,
    is_closed DESC NULLS LAST, description DESC NULLS LAST)"""

CURRENT_REQUEST_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, {LATEST_BY_FROM} AS rn FROM payment_request_versions WHERE dbt_valid_to IS NULL)
WHERE rn = 1"""

REQUEST_STATE_AS_OF_SQL = f"""
SELECT payment_request_id, partner_id, invoiced_customer_id, amount_requested_cent, created_at,
  due_date, paid_at, is_approved, is_paid, is_closed, dbt_valid_from
FROM (
  SELECT *, {LATEST_BY_FROM} AS rn FROM payment_request_versions
  WHERE dbt_valid_from <= TIMESTAMP '2022-03-31 00:00:00'
    AND (dbt_valid_to IS NULL OR dbt_valid_to > TIMESTAMP '2022-03-31 00:00:00'))
WHERE rn = 1"""

REQUEST_SEQUENCE_SQL = """
SELECT payment_request_id, partner_id, created_at,
  row_number() OVER (PARTITION BY partner_id ORDER BY created_at NULLS FIRST, payment_request_id) AS request_seq
FROM (SELECT *, row_number() OVER (PARTITION BY payment_request_id
    ORDER BY dbt_valid_from DESC, partner_id DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM payment_request_versions)
WHERE rn = 1"""


def _chain_sql(table: str, key: str, columns: list[str]) -> str:
    order = ", ".join(["dbt_valid_from", "(dbt_valid_to IS NULL)", "dbt_valid_to NULLS FIRST"] + [
        f"{c} NULLS FIRST" for c in columns if c not in (key, "dbt_valid_from", "dbt_valid_to")
    ])
    cols = ", ".join(columns)
    return f"""
WITH d AS (SELECT {cols}, count(*) AS copies FROM {table} GROUP BY ALL),
s AS (SELECT *, lead(dbt_valid_from) OVER (PARTITION BY {key} ORDER BY {order}) AS nxt FROM d),
a AS (
  SELECT {key}, count(*) AS version_count,
    count(*) FILTER (WHERE dbt_valid_to IS NULL) AS current_count,
    count(*) FILTER (WHERE nxt IS NOT NULL AND (dbt_valid_to IS NULL OR dbt_valid_to > nxt)) AS overlap_count,
    count(*) FILTER (WHERE nxt IS NOT NULL AND dbt_valid_to < nxt) AS gap_count,
    sum(copies - 1) AS repeat_count
  FROM s GROUP BY {key})
SELECT * FROM a
WHERE current_count <> 1 OR overlap_count > 0 OR gap_count > 0 OR repeat_count > 0"""


VERSION_CHAIN_AUDIT_SQL = _chain_sql("payment_request_versions", "payment_request_id", REQUEST_COLUMNS)
PARTNER_CHAIN_AUDIT_SQL = _chain_sql(
    "partner_versions",
    "partner_id",
    [
        "partner_id",
        "partner_name",
        "created_at",
        "is_suspended",
        "payment_request_approval_policy",
        "dbt_valid_from",
        "dbt_valid_to",
    ],
)

BACKDATED_INVOICES_SQL = """
WITH f AS (
  SELECT payment_request_id, arg_min(created_at, (dbt_valid_from, created_at)) AS created_at,
    min(dbt_valid_from) AS first_valid_from
  FROM payment_request_versions GROUP BY payment_request_id)
SELECT payment_request_id, created_at, first_valid_from,
  CAST(date_diff('day', CAST(created_at AS DATE), CAST(first_valid_from AS DATE)) AS INTEGER) AS days_late
FROM f
WHERE date_diff('day', CAST(created_at AS DATE), CAST(first_valid_from AS DATE)) >= 1"""

ORPHAN_PARTNER_REQUESTS_SQL = """
WITH latest AS (
  SELECT payment_request_id, amount_requested_cent FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_request_id ORDER BY dbt_valid_from DESC,
      (dbt_valid_to IS NULL) DESC, dbt_valid_to DESC NULLS LAST, partner_id DESC NULLS LAST,
      amount_requested_cent DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM payment_request_versions) WHERE rn = 1),
inv AS (
  SELECT partner_id, payment_request_id, min(created_at) AS first_created
  FROM payment_request_versions
  WHERE partner_id NOT IN (SELECT partner_id FROM partner_versions)
  GROUP BY partner_id, payment_request_id)
SELECT i.partner_id, count(*) AS invoice_count, sum(l.amount_requested_cent) / 100 AS amount,
  min(i.first_created) AS first_created_at
FROM inv i JOIN latest l USING (payment_request_id)
GROUP BY i.partner_id"""

LATEST_MODEL_SCORES_SQL = """
SELECT payment_request_id, model_probability, model_version, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_request_id
    ORDER BY scored_at DESC, model_probability DESC NULLS LAST, model_version DESC) AS rn
  FROM invoice_model_scores)
WHERE rn = 1"""

MODEL_SCORE_AUDIT_SQL = """
WITH rows AS (
  SELECT payment_request_id, model_probability, model_version, scored_at, count(*) AS copies
  FROM invoice_model_scores GROUP BY ALL),
ids AS (SELECT payment_request_id, count(*) AS n FROM rows GROUP BY payment_request_id)
SELECT 'repeated_id' AS issue, (SELECT count(*) FROM ids WHERE n > 1) AS count
UNION ALL SELECT 'exact_repeat', (SELECT coalesce(sum(copies - 1), 0) FROM rows)
UNION ALL SELECT 'null_probability', (SELECT count(*) FROM invoice_model_scores WHERE model_probability IS NULL)
UNION ALL SELECT 'out_of_range',
  (SELECT count(*) FROM invoice_model_scores WHERE model_probability < 0 OR model_probability > 1)
UNION ALL SELECT 'unknown_invoice', (SELECT count(*) FROM ids
  WHERE payment_request_id NOT IN (SELECT payment_request_id FROM payment_request_versions))"""


def _ingest(spark: SparkSession, root: str, name: str, required: list[str]) -> DataFrame:
    """Schema-checked load: invalid rows to ``<name>_quarantine`` with a reason, distinct valid rows stored."""
    rows = read_table(spark, root, name)  # stops on a missing or mistyped column before any row is read
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in required]
    reasons.append(
        F.when(
            F.col("dbt_valid_to").isNotNull() & ~(F.col("dbt_valid_to") > F.col("dbt_valid_from")),
            F.lit("dbt_valid_to not after dbt_valid_from"),
        )
    )
    checked = rows.withColumn("_reason", F.coalesce(*reasons))
    store = Store(spark, root)
    store.save(
        checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"), f"{name}_quarantine"
    )
    clean = checked.where(F.col("_reason").isNull()).drop("_reason").distinct()
    return store.save(clean, f"{name}_clean")


def ingest_request_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versioned invoice table, schema-checked, invalid rows quarantined, repeated rows collapsed."""
    return _ingest(spark, root, "payment_request_versions", REQUIRED_NOT_NULL["payment_request_versions"])


def ingest_partner_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versioned partner table, schema-checked, invalid rows quarantined, repeated rows collapsed."""
    return _ingest(spark, root, "partner_versions", REQUIRED_NOT_NULL["partner_versions"])


def _ingest_sql(table: str, required: list[str]) -> str:
    nulls = " AND ".join(f"{c} IS NOT NULL" for c in required)
    return f"""
SELECT DISTINCT * FROM {table}
WHERE {nulls} AND (dbt_valid_to IS NULL OR dbt_valid_to > dbt_valid_from)"""


INGEST_REQUEST_VERSIONS_SQL = _ingest_sql(
    "payment_request_versions",
    ["payment_request_id", "partner_id", "amount_requested_cent", "created_at", "dbt_valid_from"],
)
INGEST_PARTNER_VERSIONS_SQL = _ingest_sql("partner_versions", ["partner_id", "created_at", "dbt_valid_from"])
