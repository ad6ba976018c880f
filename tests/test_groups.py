"""Tables with a row for each invoice are joined without holding many of them in one task's memory."""

from __future__ import annotations

import re

import pytest

from book import invoice, partner, write_book
from tallyback.operators.groups import join_unique
from tallyback.plans import outcomes, queries
from tallyback.plans.backtest import Backtest


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def recorded(spark, tmp_path_factory):
    """A finished backtest of a small book, and the plan by which each of its stages was built."""
    invoices = [invoice(n, n % 3, f"2022-02-{n:02d}") for n in range(1, 21)]
    root = write_book(spark, tmp_path_factory.mktemp("book"), payment_request_versions=invoices, partner_versions=[partner(n) for n in range(3)])
    run, plans = Backtest(spark, root), {}
    save = run.store.save

    def recording(df, name):
        plans[name.split("/")[-1]] = plan_of(df)
        return save(df, name)

    run.store.save = recording
    assert run.decisions().count() == 20
    return run, plans


def test_join_unique_is_a_left_join(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, name string")
    one = spark.createDataFrame([(1, 0.5), (4, 0.7)], "id long, score double")
    two = spark.createDataFrame([(2, True, None), (3, None, 5)], "id long, flag boolean, n int")
    joined = join_unique(rows, "id", one, two)
    assert joined.columns == ["id", "name", "score", "flag", "n"]
    assert sorted(map(tuple, joined.collect())) == [(1, "a", 0.5, None, None), (2, None, None, True, None), (3, "c", None, None, 5)]


@pytest.mark.parametrize("stage", ["driver", "all_rules", "hardcut_pass"])
def test_stages_do_not_join_table_by_table(recorded, stage):
    assert not re.findall(r"Join \[payment_request_id", recorded[1][stage])


@pytest.mark.parametrize(
    "job",
    [
        queries.approval_override,
        queries.cohort_partner_summary,
        queries.decision_loss_rates,
        queries.decision_loss_rates_by_amount,
        queries.decision_outcomes,
        queries.decision_outcomes_by_amount,
        queries.hardcut_report,
        queries.segment_matrix_counts,
        outcomes.decision_loss_intervals,
        outcomes.hardcut_tradeoffs,
    ],
)
def test_reports_do_not_broadcast_the_cohort(spark, recorded, job):
    run = recorded[0]
    plan = plan_of(job(spark, run.tables.root, run))
    assert "SortMergeJoin [payment_request_id" in plan
    assert not re.findall(r"BroadcastHashJoin \[payment_request_id\S*\], \[payment_request_id\S*\], (?!LeftAnti)", plan)
