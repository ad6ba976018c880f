"""Declared schemas of the input tables.

Each table lists the columns the jobs rely on, with their Spark types.  Extra
columns in a source are allowed and passed through where a job copies rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
DBL = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampNTZType()

PAYMENT_REQUEST_VERSIONS = T.StructType(
    [
        T.StructField("payment_request_id", LONG),
        T.StructField("partner_id", LONG),
        T.StructField("invoiced_customer_id", LONG),
        T.StructField("payer_email_address", STR),
        T.StructField("amount_requested_cent", LONG),
        T.StructField("created_at", TS),
        T.StructField("due_date", DATE),
        T.StructField("paid_at", TS),
        T.StructField("is_approved", BOOL),
        T.StructField("is_paid", BOOL),
        T.StructField("is_closed", BOOL),
        T.StructField("dbt_valid_from", TS),
        T.StructField("dbt_valid_to", TS),
        T.StructField("description", STR),
    ]
)

PARTNER_VERSIONS = T.StructType(
    [
        T.StructField("partner_id", LONG),
        T.StructField("partner_name", STR),
        T.StructField("created_at", TS),
        T.StructField("is_suspended", BOOL),
        T.StructField("payment_request_approval_policy", STR),
        T.StructField("dbt_valid_from", TS),
        T.StructField("dbt_valid_to", TS),
    ]
)

INVOICE_MODEL_SCORES = T.StructType(
    [
        T.StructField("payment_request_id", LONG),
        T.StructField("model_probability", DBL),
        T.StructField("model_version", STR),
        T.StructField("scored_at", TS),
    ]
)

REQUEST_CHANGES = T.StructType(
    [
        T.StructField("change_id", LONG),
        T.StructField("payment_request_id", LONG),
        T.StructField("change_type", STR),
        T.StructField("changed_at", TS),
        T.StructField("received_at", TS),
        T.StructField("partner_id", LONG),
        T.StructField("invoiced_customer_id", LONG),
        T.StructField("payer_email_address", STR),
        T.StructField("amount_requested_cent", LONG),
        T.StructField("created_at", TS),
        T.StructField("due_date", DATE),
        T.StructField("paid_at", TS),
        T.StructField("is_approved", BOOL),
        T.StructField("is_paid", BOOL),
        T.StructField("is_closed", BOOL),
    ]
)

PARTNER_BALANCES = T.StructType(
    [
        T.StructField("partner_id", LONG),
        T.StructField("balance_date", DATE),
        T.StructField("open_balance_usd", DBL),
    ]
)

DOMAIN_LISTS = T.StructType(
    [
        T.StructField("domain", STR),
        T.StructField("list_name", STR),
        T.StructField("added_on", DATE),
    ]
)

# Columns that may hold no nulls for a row to be usable, per versioned table.
REQUIRED_NOT_NULL = {
    "payment_request_versions": [
        "payment_request_id",
        "partner_id",
        "amount_requested_cent",
        "created_at",
        "dbt_valid_from",
    ],
    "partner_versions": ["partner_id", "created_at", "dbt_valid_from"],
}

SCHEMAS = {
    "payment_request_versions": PAYMENT_REQUEST_VERSIONS,
    "partner_versions": PARTNER_VERSIONS,
    "invoice_model_scores": INVOICE_MODEL_SCORES,
    "request_changes": REQUEST_CHANGES,
    "partner_balances": PARTNER_BALANCES,
    "domain_lists": DOMAIN_LISTS,
}
