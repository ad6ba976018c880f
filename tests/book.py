"""Small invoice books built row by row for tests."""

from __future__ import annotations

import datetime as dt

from tallyback.sources.schemas import SCHEMAS


def day(text: str) -> dt.datetime:
    """A moment from a date, or a date and time."""
    return dt.datetime.fromisoformat(text)


def invoice(number: int, partner: int, created: str, client: int | None = None, **other) -> dict:
    """One open version of an approved, unpaid invoice of 100.00, valid from its creation."""
    row = {
        "payment_request_id": number,
        "partner_id": partner,
        "invoiced_customer_id": client if client is not None else partner + 1000,
        "payer_email_address": "payer@shop.example",
        "amount_requested_cent": 10_000,
        "created_at": day(created),
        "due_date": None,
        "paid_at": None,
        "is_approved": True,
        "is_paid": False,
        "is_closed": False,
        "dbt_valid_from": day(created),
        "dbt_valid_to": None,
        "description": None,
    }
    return row | {k: (dt.date.fromisoformat(v) if k == "due_date" else day(v)) if isinstance(v, str) and k in ("due_date", "paid_at", "dbt_valid_from", "dbt_valid_to") else v for k, v in other.items()}


def partner(number: int, since: str = "2021-01-01", suspended: bool = False, policy: str = "standard", until: str | None = None) -> dict:
    return {
        "partner_id": number,
        "partner_name": f"partner {number}",
        "created_at": day("2021-01-01"),
        "is_suspended": suspended,
        "payment_request_approval_policy": policy,
        "dbt_valid_from": day(since),
        "dbt_valid_to": day(until) if until else None,
    }


def write_book(spark, folder, **tables: list[dict]) -> str:
    """Write the given tables, and empty ones for all others; return the folder."""
    for name, schema in SCHEMAS.items():
        rows = [tuple(r[c] for c in schema.names) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
