"""The backtest as a chain of stored stages.

Each stage is built once per :class:`Backtest`, written to the shared store
and read back, so every later stage starts from files. Jobs share stages only if
they are given the same :class:`Backtest`, and a new one reads the inputs anew:

``driver`` (the cohort) -> ``partner_hardcut_checks_1`` (its partners' state), ``history_days`` (what changes by partner or
client and day) -> ``partner_history``, ``client_history`` (exposure and track record) -> ``partner_hardcuts_checks``, ``client_hardcuts_checks``,
``partner_segmentation``, ``client_segmentation`` -> ``all_rules`` ->
``hardcut_pass`` -> ``final_decision`` -> reports.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import cohort as C
from tallyback.operators import crediting as CR
from tallyback.operators import decision as D
from tallyback.operators import history as H
from tallyback.operators import reports as R
from tallyback.operators.groups import join_unique
from tallyback.operators.scores import latest_scores
from tallyback.policy import Policy
from tallyback.sources.store import Store
from tallyback.sources.tables import Tables

SIDES = H.SIDES


class Backtest:
    """One run of a policy over one folder of input tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        policy: Policy | None = None,
        requests: DataFrame | None = None,
        candidates: DataFrame | None = None,
        name: str | None = None,
        closed: bool = False,
    ):
        """``requests`` replaces the versioned invoice table; ``candidates``, shaped like
        it, is where the cohort is chosen from instead (the invoices to decide). ``name``
        is the folder of the stored stages, empty for none; other policies than the default
        have their own. ``closed`` decides closed invoices instead of unclosed ones."""
        self.spark = spark
        self.tables = Tables(spark, root)
        if requests is not None:
            self.tables.use("payment_request_versions", requests)
        self.candidates = candidates
        self.closed = closed
        self.policy = policy or Policy()
        self.store = Store(spark, root)
        digest = hashlib.sha256(repr(self.policy).encode()).hexdigest()[:12]
        self.name = name if name is not None else "backtest" if self.policy == Policy() else f"backtest-{digest}"
        self._stages: dict[str, DataFrame] = {}
        self.both_sides = False

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a stage once for this run, store it, and go on from the stored rows."""
        if name not in self._stages:
            self._stages[name] = self.store.save(build(), f"{self.name}/{name}".lstrip("/"))
        return self._stages[name]

    def build_features(self) -> None:
        """Build the stages behind the features, those that don't need each other at the same time.

        None of them fills the cluster to its end, so the next one uses what is idle.
        """
        self.both_sides = not {"partner_history", "client_history"} & set(self._stages)
        self.cohort()
        steps = [
            [self.partner_state, self.begin_history],
            [partial(self.history, side) for side in SIDES],
            [partial(build, side) for build in (self.checks, self.track) for side in SIDES],
        ]
        with ThreadPoolExecutor() as pool:
            for step in steps:
                for done in [pool.submit(build) for build in step]:
                    done.result()

    def begin_history(self) -> None:
        """What both sides' history is made from."""
        if self.both_sides:
            self.history_days("partner")

    # ----- cohort ------------------------------------------------------------

    def cohort(self) -> DataFrame:
        """Cohort invoices with amount, payer domain, free-mail flag and outcome labels."""

        def build():
            source = self.candidates if self.candidates is not None else self.tables.requests
            picked = C.select_cohort(source, self.tables.domains, self.policy, self.closed)
            picked = picked.withColumn("amount", E.cents_to_units("amount_requested_cent"))
            return C.free_mail_flags(picked, self.tables.domains, self.policy)

        return self.stage("driver", build)

    # ----- partner and client features ---------------------------------------

    def partner_state(self) -> DataFrame:
        return self.stage(
            "partner_hardcut_checks_1", lambda: D.partner_state(self.cohort(), self.tables.partners, self.policy)
        )

    def specs(self) -> list[H.Spec]:
        """What is summed over the history of each side."""
        return [H.exposure_spec(self.policy), H.track_spec(self.policy)]

    def history_days(self, side: str) -> DataFrame:
        """Changes of one side's sums by day. Only these are stored, not the versions behind them.

        One pass over the invoice table gives those of both sides once both are needed.
        """
        name = "history_days" if self.both_sides else f"{side}_days"

        def build():
            sides = tuple(SIDES) if self.both_sides else (side,)
            visible = H.visible_versions(self.tables.requests, self.policy.end_day, sides)
            return H.daily_sums(visible, self.specs(), self.policy.start_day, self.policy.end_day)

        return self.stage(name, build).where(F.col("side") == side)

    def history(self, side: str) -> DataFrame:
        """Raw exposure and track-record sums of one side for each cohort invoice."""
        return self.stage(f"{side}_history", lambda: H.history_measures(self.history_days(side), self.cohort(), SIDES[side], self.specs()))

    def checks(self, side: str) -> DataFrame:
        """Exposure, aging, delinquency and credit limit of one side."""
        key = SIDES[side]
        rules = self.policy.partner_limit_rules if side == "partner" else self.policy.client_limit_rules
        return self.stage(
            f"{side}_hardcuts_checks", lambda: H.finish_exposure(self.history(side), key, self.policy, rules)
        )

    def track(self, side: str) -> DataFrame:
        """Seasoned track record of one side."""
        return self.stage(f"{side}_segmentation", lambda: H.finish_track(self.history(side), SIDES[side]))

    def segments(self, side: str, basis: str | None = None) -> DataFrame:
        """History flag and risk segment of one side."""
        t = self.track(side)
        has = self.policy.has_history(F.col("total_approved"), F.col("total_approved_count"), basis)
        return t.select(
            "payment_request_id",
            SIDES[side],
            has.alias(f"{side}_has_history"),
            self.policy.segment(has, F.col("dpd30_plus_rate")).alias(f"{side}_segmentation"),
        )

    def scores(self) -> DataFrame:
        return latest_scores(self.tables.scores)

    # ----- hard cuts and decisions -------------------------------------------

    def all_rules(self) -> DataFrame:
        """The 31-column feature table per cohort invoice."""

        def build():
            self.build_features()
            c = self.cohort()
            base = c.select(
                "payment_request_id",
                "created_at",
                "due_date",
                "partner_id",
                "amount",
                "payer_email_address",
                *[f"dpd{n}" for n in self.policy.past_due_labels],
                *[f"dpc{n}" for n in self.policy.past_creation_labels],
            )
            state = self.partner_state().select("payment_request_id", "is_suspended", "payment_request_approval_policy")
            sides = []
            for side in SIDES:
                ch = self.checks(side)
                sides.append(
                    ch.select(
                        "payment_request_id",
                        *[
                            F.col(m).alias(f"{m}_{side}")
                            for m in (
                                "total_requested",
                                "total_approved",
                                "total_outstanding",
                                "dpc90_rate",
                                "dpc120_rate",
                                "limit_with_history",
                            )
                        ],
                    )
                )
            pseg = self.segments("partner").drop("partner_id")
            cseg = self.segments("client").drop("invoiced_customer_id")
            score = self.scores().select("payment_request_id", "model_probability")
            out = join_unique(base, "payment_request_id", state, *sides, pseg, cseg, score)
            return out.select(
                "payment_request_id",
                "created_at",
                "due_date",
                "partner_id",
                "amount",
                "payer_email_address",
                "is_suspended",
                "payment_request_approval_policy",
                *[f"dpd{n}" for n in self.policy.past_due_labels],
                *[f"dpc{n}" for n in self.policy.past_creation_labels],
                *[
                    f"{m}_{side}"
                    for side in SIDES
                    for m in (
                        "total_requested",
                        "total_approved",
                        "total_outstanding",
                        "dpc90_rate",
                        "dpc120_rate",
                        "limit_with_history",
                    )
                ],
                "partner_has_history",
                "client_has_history",
                "partner_segmentation",
                "client_segmentation",
                "model_probability",
            )

        return self.stage("all_rules", build)

    def hardcuts(self) -> DataFrame:
        """Independent checks and the first failing hard cut."""

        def build():
            f = self.all_rules()
            checked = D.rule_checks(f, self.policy).withColumn("hardcut_check", D.first_failed())
            free = self.cohort().select("payment_request_id", "is_free_mail")
            return join_unique(checked, "payment_request_id", free).select(
                "payment_request_id",
                "amount",
                "payer_email_address",
                *[f"dpd{n}" for n in sorted(self.policy.past_due_labels, reverse=True)],
                *[f"dpc{n}" for n in self.policy.past_creation_labels],
                "due_date",
                "model_probability",
                "current_dpc90_rate_check_client",
                "current_dpc120_rate_check_client",
                "current_dpc90_rate_check_partner",
                "current_dpc120_rate_check_partner",
                "partner_always_manual_check",
                "partner_suspended_check",
                "partner_has_history_check",
                "client_has_history_check",
                "client_has_history",
                "partner_has_history",
                "partner_segmentation",
                "client_segmentation",
                "hardcut_check",
                "is_free_mail",
            )

        return self.stage("hardcut_pass", build)

    def decisions(self) -> DataFrame:
        """Automatic approval or manual review per cohort invoice."""

        def build():
            h = self.hardcuts()
            decided = self.policy.decision(
                F.col("hardcut_check"),
                F.col("partner_segmentation"),
                F.col("client_segmentation"),
                F.col("is_free_mail"),
            )
            return h.withColumn("auto_decision", decided).drop("is_free_mail")

        return self.stage("final_decision", build)

    # ----- reports ----------------------------------------------------------

    def report_rows(self) -> DataFrame:
        return R.report_rows(self.decisions(), self.cohort(), self.policy)

    def decision_outcomes(self, weight: str = "id") -> DataFrame:
        return R.decision_outcomes(self.report_rows(), weight)

    def decision_loss_rates(self, weight: str = "id") -> DataFrame:
        return R.decision_loss_rates(self.report_rows(), self.policy, weight)

    def run_all(self) -> dict[str, DataFrame]:
        """Build and store every stage and both reports; return them by name."""
        self.build_features()
        out = {
            "cohort": self.cohort(),
            "partner_state": self.partner_state(),
            "partner_checks": self.checks("partner"),
            "client_checks": self.checks("client"),
            "partner_segmentation": self.track("partner"),
            "client_segmentation": self.track("client"),
            "all_rules": self.all_rules(),
            "hardcut_pass": self.hardcuts(),
            "final_decision": self.decisions(),
        }
        out["decision_outcomes"] = self.stage("decision_outcomes", lambda: self.decision_outcomes())
        out["decision_loss_rates"] = self.stage("decision_loss_rates", lambda: self.decision_loss_rates())
        return out


def backtest_of(spark: SparkSession, root: str, policy: Policy | Backtest | None = None) -> Backtest:
    """A new run of a policy, or the given run, whose stages are then shared."""
    return policy if isinstance(policy, Backtest) else Backtest(spark, root, policy)


class WrittenCrediting(Backtest):
    """A backtest in which each history invoice counts for one cohort invoice only.

    This is how the first reports were made. The latest cohort invoice of a partner or client
    gets all its history, and the others have none, so leaving out one invoice can change others.
    """

    def __init__(self, spark: SparkSession, root: str, policy: Policy | None = None):
        super().__init__(spark, root, policy)
        self.name = f"written-{self.name}"

    def partner_state(self) -> DataFrame:
        return self.stage("partner_hardcut_checks_1", lambda: CR.credited_state(self.cohort(), self.tables.partners))

    def begin_history(self) -> None:
        """Nothing: each side reads the invoice table for itself."""

    def history(self, side: str) -> DataFrame:
        lag = self.policy.partner_track_lag if side == "partner" else self.policy.client_track_lag
        return self.stage(f"{side}_history", lambda: CR.credited_history(self.tables.requests, self.cohort(), SIDES[side], self.policy, lag))
