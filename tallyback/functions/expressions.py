"""Column expressions shared by the operators.

All of them are Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, the type of every timestamp in the inputs."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_literal(value: str | dt.date) -> Column:
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.expr(f"DATE '{text}'")


def to_day(c: ColumnOrName) -> Column:
    """Timestamp to calendar day; all visibility and age tests work on days."""
    return F.to_date(col(c))


def cents_to_units(cents: ColumnOrName) -> Column:
    """Integer cents to currency units as a double; sums stay in cents first."""
    return col(cents) / F.lit(100)


def email_domain(email: ColumnOrName) -> Column:
    """Text after the first '@' up to any second '@'; null without an '@'.

    Nothing is trimmed or case-folded: the agency match is exact.
    """
    e = col(email)
    return F.when(F.instr(e, "@") > 0, F.get(F.split(e, "@", -1), 1))


def is_true(c: ColumnOrName) -> Column:
    """True only for a true flag; a null flag fails."""
    return F.coalesce(col(c) == F.lit(True), F.lit(False))


def is_false(c: ColumnOrName) -> Column:
    """True only for a false flag; a null flag fails."""
    return F.coalesce(col(c) == F.lit(False), F.lit(False))


def approved_flag(prefix: str = "") -> Column:
    """An invoice counts as approved when it is not closed and is approved."""
    return is_false(f"{prefix}is_closed") & is_true(f"{prefix}is_approved")


def open_flag(prefix: str = "") -> Column:
    """Approved and not yet paid: the invoice is part of the open balance."""
    return approved_flag(prefix) & is_false(f"{prefix}is_paid")


def days_past_due(paid_at: ColumnOrName, due_date: ColumnOrName, clock: Column) -> Column:
    """Payment day (or the clock while unpaid) minus the due date, in days."""
    return F.datediff(F.coalesce(to_day(paid_at), clock), col(due_date))


def past_due_label(paid_at: ColumnOrName, due_date: ColumnOrName, clock: Column, days: int) -> Column:
    """1 when paid, or still unpaid at the clock, at least ``days`` after the due date."""
    return F.when(days_past_due(paid_at, due_date, clock) >= days, F.lit(1)).otherwise(F.lit(0))


def past_creation_label(created_at: ColumnOrName, is_paid: ColumnOrName, clock: Column, days: int) -> Column:
    """1 when unpaid (a false flag) and at least ``days`` old at the clock."""
    old = F.datediff(clock, to_day(created_at)) >= days
    return F.when(old & (col(is_paid) == F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double, null when either is null or den is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def check(fails: Column) -> Column:
    """'Fail' when the test is true, 'Pass' otherwise, including a null test."""
    return F.when(fails, F.lit("Fail")).otherwise(F.lit("Pass"))
