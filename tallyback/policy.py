"""The approval policy and the run parameters of a backtest.

Every threshold, lag, list name, rule order and matrix cell the backtest uses
lives here, so a candidate policy is one frozen value and a grid of policies is
a list of them.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_HISTORY = "No History"
BUCKETS = ("Bucket 1", "Bucket 2", "Bucket 3")
AUTO = "Auto Approve"
MANUAL = "Manual review"

# Hard cuts in priority order: the first failing one names the outcome.
HARDCUT_ORDER = (
    "partner_suspended_check",
    "current_dpc90_rate_check_client",
    "current_dpc120_rate_check_client",
    "current_dpc90_rate_check_partner",
    "current_dpc120_rate_check_partner",
    "partner_always_manual_check",
)

# Segment pairs (partner, client) approved automatically once every hard cut passes.
DEFAULT_AUTO_CELLS = (
    ("Bucket 1", "Bucket 1"),
    ("Bucket 1", "Bucket 2"),
    ("Bucket 2", "Bucket 1"),
    ("No History", "Bucket 1"),
)
# Pairs approved automatically only when the payer is not on a free-mail domain.
DEFAULT_NON_FREE_MAIL_CELLS = (("Bucket 1", "No History"),)


@dataclasses.dataclass(frozen=True)
class LimitRule:
    """Limit 0 when at least ``min_count`` open invoices are ``days`` past due
    and they hold at least ``min_rate`` of the open balance."""

    days: int
    min_count: int
    min_rate: float


PARTNER_LIMIT_RULES = (LimitRule(60, 2, 0.20), LimitRule(30, 2, 0.25), LimitRule(0, 3, 0.90))
CLIENT_LIMIT_RULES = (LimitRule(60, 2, 0.15), LimitRule(30, 2, 0.20), LimitRule(0, 3, 0.75))


@dataclasses.dataclass(frozen=True)
class Policy:
    """Parameters of one backtest run.

    ``cohort_start`` and ``cohort_end`` bound ``created_at`` inclusively, so
    the last day counts only at midnight.  ``as_of`` is the clock for outcome
    labels and maturity; it does not rewind the data.
    """

    cohort_start: str = "2022-01-01 00:00:00"
    cohort_end: str = "2022-04-15 00:00:00"
    as_of: str = "2022-06-30"
    excluded_list: str = "agency_excluded"
    free_mail_list: str = "free_mail"
    past_due_labels: tuple[int, ...] = (30, 60, 90)
    past_creation_labels: tuple[int, ...] = (60, 90, 120)
    aging_days: tuple[int, ...] = (90, 120)
    delinquency_days: tuple[int, ...] = (0, 30, 60)
    partner_limit_rules: tuple[LimitRule, ...] = PARTNER_LIMIT_RULES
    client_limit_rules: tuple[LimitRule, ...] = CLIENT_LIMIT_RULES
    limit_amount: int = 50000
    partner_track_lag: int = 65
    client_track_lag: int = 60
    track_late_days: int = 30
    history_basis: str = "amount"  # "amount": approved total above minimum; "count": approved invoices
    history_minimum: float = 2
    bucket_bounds: tuple[float, float, float] = (0.15, 0.30, 1.01)
    client_dpc90_max: float = 0.15
    client_dpc120_max: float = 0.05
    partner_dpc90_max: float = 0.15
    partner_dpc120_max: float = 0.05
    manual_policy_value: str = "always_manual_review"
    auto_policy_value: str = "always_automatic_approval"
    auto_cells: tuple[tuple[str, str], ...] = DEFAULT_AUTO_CELLS
    non_free_mail_cells: tuple[tuple[str, str], ...] = DEFAULT_NON_FREE_MAIL_CELLS
    model_threshold: float = 0.5
    overdraft_threshold: float = 50.0
    maturity_days: int = 60
    excluded_ids: tuple[int, ...] | None = None  # None: the two lowest cohort ids
    excluded_id_count: int = 2

    @property
    def start_day(self) -> dt.date:
        return dt.date.fromisoformat(self.cohort_start[:10])

    @property
    def end_day(self) -> dt.date:
        return dt.date.fromisoformat(self.cohort_end[:10])

    @property
    def as_of_day(self) -> dt.date:
        return dt.date.fromisoformat(self.as_of[:10])

    def replace(self, **changes) -> "Policy":
        return dataclasses.replace(self, **changes)

    # ----- rule expressions -------------------------------------------------

    @staticmethod
    def limit(rules: tuple[LimitRule, ...], amount: int, prefix: str = "") -> Column:
        """Limit 0 when any rule holds, else ``amount``; a null rate fails its rule."""
        expr = None
        for r in rules:
            cond = (F.col(f"{prefix}dpd{r.days}_count") >= r.min_count) & (
                F.col(f"{prefix}dpd{r.days}_plus_rate") >= F.lit(r.min_rate)
            )
            expr = F.when(cond, F.lit(0).cast("bigint")) if expr is None else expr.when(cond, F.lit(0).cast("bigint"))
        return expr.otherwise(F.lit(amount).cast("bigint"))

    def has_history(self, total_approved: Column, approved_count: Column, basis: str | None = None) -> Column:
        """Whether a side has a track record.

        The default compares the approved *amount* with the minimum; the
        ``count`` basis asks for more approved invoices than the minimum.
        """
        basis = basis or self.history_basis
        if basis == "count":
            return F.coalesce(approved_count, F.lit(0)) > F.lit(self.history_minimum)
        return F.coalesce(total_approved, F.lit(0)) > F.lit(self.history_minimum)

    def segment(self, has_history: Column, late_rate: Column) -> Column:
        """'No History' without history, else the bucket of the 30-day late share."""
        r = F.coalesce(late_rate, F.lit(0.0))
        b1, b2, b3 = self.bucket_bounds
        return (
            F.when(~has_history, F.lit(NO_HISTORY))
            .when(r < F.lit(b1), F.lit(BUCKETS[0]))
            .when(r < F.lit(b2), F.lit(BUCKETS[1]))
            .when(r < F.lit(b3), F.lit(BUCKETS[2]))
        )

    def decision(self, hardcut: Column, partner_seg: Column, client_seg: Column, free_mail: Column) -> Column:
        """'Auto Approve' for a passing invoice in an automatic cell, else manual review."""
        cells = None
        for p, c in self.auto_cells:
            cond = (partner_seg == F.lit(p)) & (client_seg == F.lit(c))
            cells = cond if cells is None else cells | cond
        for p, c in self.non_free_mail_cells:
            cond = (partner_seg == F.lit(p)) & (client_seg == F.lit(c)) & ~free_mail
            cells = cond if cells is None else cells | cond
        if cells is None:
            cells = F.lit(False)
        return F.when((hardcut == F.lit("Pass")) & cells, F.lit(AUTO)).otherwise(F.lit(MANUAL))
