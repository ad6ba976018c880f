"""Portfolio jobs on small books, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

from book import invoice, partner, write_book
from conftest import data_dir
from tallyback.functions import expressions as E
from tallyback.operators import versions as V
from tallyback.operators.cohort import COHORT_COLUMNS
from tallyback.plans import portfolio as P
from tallyback.plans import queries as Q
from tallyback.plans.backtest import Backtest
from tallyback.sources.schemas import SCHEMAS
from tallyback.sources.store import Store


def test_roll_rates(spark, tmp_path):
    def versions(number, *parts, **other):
        return [invoice(number, 1, "2022-01-05", dbt_valid_from=a, dbt_valid_to=b, **other | flags) for a, b, flags in parts]

    book = [
        *versions(1, ("2022-01-05", "2022-02-10", {}), ("2022-02-10", None, {"is_paid": True}), due_date="2022-02-02"),
        *versions(2, ("2022-01-05", None, {}), due_date="2022-02-01"),
        *versions(3, ("2022-01-05", "2022-03-01", {}), ("2022-03-01", None, {"is_closed": True}), due_date="2022-01-02"),
        *versions(4, ("2022-02-01", "2022-02-20", {})),
    ]
    book.append(book[2])
    root = write_book(spark, tmp_path, payment_request_versions=book)
    month = dt.date(2022, 2, 1)
    found = [tuple(r)[1:] for r in P.delinquency_roll_rates(spark, root, month, month).collect()]
    assert sorted(found) == [
        ("0-29", "0-29", 1, 100.0, 1.0),
        ("30-59", "closed", 1, 100.0, 1.0),
        ("no due date", "other", 1, 100.0, 1.0),
        ("not due", "paid", 1, 100.0, 1.0),
    ]


def test_monthly_states_are_those_of_each_moment(spark):
    """Versions overlap, repeat, start together and end before they start; some lack values."""
    draw, start = random.Random(8), dt.datetime(2022, 1, 1)
    rows = []
    for _ in range(600):
        begun = start + dt.timedelta(hours=12 * draw.randrange(-20, 200))
        ended = draw.choice([None, begun, begun + dt.timedelta(hours=12 * draw.randrange(-5, 150))])
        other = {"amount_requested_cent": draw.randrange(3), "is_paid": draw.choice([None, True, False]), "payer_email_address": draw.choice([None, "a@x.example"])}
        rows.append(invoice(draw.choice([1, 1, *range(2, 40)]), 1, "2022-01-01", **other) | {"dbt_valid_from": begun, "dbt_valid_to": ended})
    schema = SCHEMAS["payment_request_versions"]
    versions = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows + rows[:50]], schema)
    states = P.monthly_states(versions, dt.date(2022, 1, 1), dt.date(2022, 4, 1))
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate")]  # repeated rows aren't shuffled
    found = sorted((r.month_start, *[str(r[c]) for c in COHORT_COLUMNS]) for r in states.collect())
    expected = []
    for month in range(1, 5):
        at = V.state_as_of(versions.select(*COHORT_COLUMNS), E.ts_literal(dt.datetime(2022, month, 1)))
        expected += [(dt.date(2022, month, 1), *[str(r[c]) for c in COHORT_COLUMNS]) for r in at.collect()]
    assert found == sorted(expected)


def test_limit_replay_matches_a_loop_over_each_partner(spark, run_of):
    root = data_dir("sf0.01")
    run = run_of(root)
    invoices = {r.payment_request_id: r for r in run.cohort().collect()}
    limits = {r.payment_request_id: r.limit_with_history for r in run.checks("partner").collect()}
    auto = {r.payment_request_id: r.auto_decision for r in run.decisions().collect()}
    approved, expected = {}, {}
    for r in sorted(invoices.values(), key=lambda r: (r.partner_id, r.created_at, r.payment_request_id)):
        mine = approved.setdefault(r.partner_id, [])
        owed = sum(a.amount_requested_cent for a in mine if a.paid_at is None or a.paid_at > r.created_at)
        passes = auto[r.payment_request_id] == "Auto Approve" and owed + r.amount_requested_cent <= 100 * limits[r.payment_request_id]
        expected[r.payment_request_id] = (owed / 100, "Auto Approve" if passes else "Manual review")
        mine += [r] * passes
    found = {r.payment_request_id: (r.open_before, r.limited_decision) for r in P.limit_enforced_replay(spark, root, run).collect()}
    assert found == expected


def test_limits_with_ties_and_odd_payments_match_a_loop(spark):
    draw, start = random.Random(5), dt.datetime(2022, 1, 1)
    rows = []
    for k in range(400):
        created = start + dt.timedelta(hours=6 * draw.randrange(40))
        paid = draw.choice([None, created, created + dt.timedelta(hours=6 * draw.randrange(-3, 20))])
        partner_id = draw.randrange(6)
        rows.append((k, partner_id, created, paid, draw.randrange(-1, 9), draw.random() < 0.7, 10_000 if partner_id == 0 else draw.choice([12, 15])))
    expected, granted = {}, []
    for k, partner_id, created, paid, cents, approved, limit in sorted(rows, key=lambda r: (r[2], r[0])):
        owed = sum(c for p, until, c in granted if p == partner_id and (until is None or until > created))
        expected[k] = (owed, approved and owed + cents <= limit)
        granted += [(partner_id, paid, cents)] * expected[k][1]
    schema = "payment_request_id long, partner_id long, created_at timestamp, paid_at timestamp, cents long, approved boolean, limit_cents long"
    found = {r.payment_request_id: (r.open_cents, r.granted) for r in P.within_limits(spark.createDataFrame(rows, schema)).collect()}
    assert found == expected
    assert 0 < sum(g for _, g in found.values()) < sum(r[5] for r in rows)


def test_clients_are_linked_through_other_clients(spark, tmp_path):
    uses = [(7, " A@x.example"), (5, "a@X.example"), (5, "b@x.example"), (9, "b@x.example "), (1, "no address"), (2, "no address"), (3, None), (None, "a@x.example")]
    book = [invoice(k, 1, "2022-01-01", client=0, payer_email_address=e) | {"invoiced_customer_id": c} for k, (c, e) in enumerate(uses)]
    book[1]["is_paid"] = True
    root = write_book(spark, tmp_path, payment_request_versions=book)
    found = {r.invoiced_customer_id: tuple(r)[1:] for r in P.linked_client_exposure(spark, root).collect()}
    linked = {7: (5, 3, 100.0, 300.0), 5: (5, 3, 100.0, 300.0), 9: (5, 3, 100.0, 300.0)}
    assert found == linked | {k: (k, 1, 100.0, 100.0) for k in (1, 2, 3)}


def test_late_payment_model_beats_the_share_of_each_segment(spark, tmp_path):
    draw, book = random.Random(3), []
    for k in range(900):
        late = draw.random() < (0.8 if k % 2 else 0.1)
        paid = dt.datetime(2022, 3, 1) + dt.timedelta(days=45 if late else 1)
        book.append(invoice(k, k % 40, f"2022-0{1 + k % 3}-10 08:00:00", amount_requested_cent=500_000 if k % 2 else 2_000, due_date="2022-03-01", paid_at=paid, is_paid=True))
    # Older invoices, paid late by every fourth partner, give the partners different segments.
    book += [invoice(1000 + k, k, "2021-06-01", due_date="2021-07-01", paid_at="2021-09-20" if k % 4 == 0 else "2021-07-01", is_paid=True) for k in range(20)]
    root = write_book(spark, tmp_path, payment_request_versions=book, partner_versions=[partner(k) for k in range(40)])
    run = Backtest(spark, root)
    found = {r.payment_request_id: r for r in P.train_late_payment_model(spark, root, run).collect()}
    labels = {r.payment_request_id: r.dpd30 for r in Q.build_cohort(spark, root, run).collect()}
    assert {k for k, r in found.items() if r.in_training} == {k for k in range(900) if k % 3 < 2}
    assert all(0 < r.probability < 1 for r in found.values())
    report = Store(spark, root).load("late_payment_model").first()
    segments: dict[str, list[int]] = {}
    for r in run.all_rules().collect():
        if found[r.payment_request_id].in_training:
            segments.setdefault(r.partner_segmentation, []).append(labels[r.payment_request_id])
    assert len(segments) > 1
    base = 0.0
    for late in segments.values():
        share = sum(late) / len(late)
        base -= (sum(late) * math.log(share) + (len(late) - sum(late)) * math.log(1 - share)) / 600
    assert report.training_log_loss < base - 0.1
    assert report.later_log_loss < base


def test_model_without_late_invoices_gives_everyone_the_same_chance(spark, tmp_path):
    root = write_book(spark, tmp_path, payment_request_versions=[invoice(k, 1, "2022-02-10", due_date="2022-03-01", paid_at="2022-03-01", is_paid=True) for k in (1, 2)])
    assert {r.probability for r in P.train_late_payment_model(spark, root).collect()} == {0.25}
