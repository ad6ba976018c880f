"""What decisions cost, how sure that is, and who pays: against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from book import day, invoice, partner, write_book
from compare import same_rows
from conftest import data_dir
from tallyback.plans import outcomes as O
from tallyback.plans import payers as P
from tallyback.plans import queries as Q
from tallyback.plans import scores as S
from tallyback.plans.backtest import Backtest
from tallyback.policy import HARDCUT_ORDER, Policy
from tallyback.sources.store import Store

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
def test_tradeoffs_match_decisions_taken_with_the_cuts_off(spark, run_of, scale):
    bt = run_of(data_dir(scale))
    found = {r.switched_off: r for r in O.hardcut_tradeoffs(spark, "", bt).collect()}
    rows = bt.hardcuts().join(Q.matured_cohort(spark, "", bt).select("payment_request_id"), "payment_request_id").collect()
    cents = {r.payment_request_id: r.amount_requested_cent for r in bt.cohort().collect()}
    auto, unless_free = set(Policy().auto_cells), set(Policy().non_free_mail_cells)
    assert len(found) == 64
    for count in range(7):
        for off in itertools.combinations(HARDCUT_ORDER, count):
            passed = [r for r in rows if all(r[c] == "Pass" for c in HARDCUT_ORDER if c not in off)]
            cells = [((r.partner_segmentation, r.client_segmentation), r) for r in passed]
            approved = [r for cell, r in cells if cell in auto or (cell in unless_free and not r.is_free_mail)]
            total = sum(cents[r.payment_request_id] for r in approved)
            rates = [sum(cents[r.payment_request_id] for r in approved if r[f"dpd{n}"]) / total if total else None for n in (30, 60)]
            row = found[",".join(off)]
            assert (row.approved_count, row.approved_amount) == (len(approved), total / 100)
            assert [row.dpd30_rate, row.dpd60_rate] == pytest.approx(rates)


@pytest.mark.parametrize("scale", SCALES)
def test_payment_curves_match_a_plain_loop(spark, run_of, scale):
    bt, clock = run_of(data_dir(scale)), Policy().as_of_day
    segments = [{r[0]: r[1] for r in bt.segments(s).select("payment_request_id", f"{s}_segmentation").collect()} for s in ("partner", "client")]
    cells = defaultdict(list)
    for r in bt.cohort().where(f"due_date <= DATE '{clock}'").collect():
        paid = r.paid_at is not None and r.paid_at.date() <= clock
        late = max(((r.paid_at.date() if paid else clock) - r.due_date).days, 0)
        cells[tuple(s[r.payment_request_id] for s in segments)].append((late, paid))
    expected = []
    for cell, invoices in cells.items():
        unpaid = 1.0
        for late in sorted({t for t, paid in invoices if paid}):
            at_risk, paid = sum(t >= late for t, _ in invoices), sum(p for t, p in invoices if t == late)
            unpaid *= 1 - paid / at_risk
            expected.append((*cell, late, at_risk, paid, unpaid))
    same_rows([tuple(r) for r in O.payment_time_curves(spark, "", bt).collect()], expected)


def test_intervals_cover_the_spread_of_resampled_rates(spark, run_of):
    bt = run_of(data_dir("sf0.01"))
    found = {r.auto_decision: r for r in O.decision_loss_intervals(spark, "", bt).collect()}
    assert found == {r.auto_decision: r for r in O.decision_loss_intervals(spark, "", bt).collect()}
    rates = {r.auto_decision: r for r in Q.decision_loss_rates_by_amount(spark, "", bt).collect()}
    draw = np.random.default_rng(1)
    for decision, row in found.items():
        assert (row.request_count, row.dpd30_rate, row.dpd60_rate) == (rates[decision].request_count, rates[decision].dpd30_rate, rates[decision].dpd60_rate)
        due = dt.date(2022, 6, 30) - dt.timedelta(days=60)
        rows = [r for r in bt.report_rows().where(f"auto_decision = '{decision}'").collect() if r.due_date and r.due_date <= due]
        table = np.array([(r.amount_requested_cent, r.amount_requested_cent * r.dpd30, r.amount_requested_cent * r.dpd60) for r in rows], float)
        sums = np.array([table[draw.integers(0, len(table), len(table))].sum(axis=0) for _ in range(20_000)])
        for k, n in enumerate((30, 60), 1):
            spread = np.quantile(sums[:, k] / sums[:, 0], [0.01, 0.04, 0.96, 0.99])
            assert spread[0] <= row[f"dpd{n}_low"] <= spread[1]
            assert spread[2] <= row[f"dpd{n}_high"] <= spread[3]


def test_closed_invoices_are_judged_by_what_came_before_them(spark, tmp_path):
    good = {"due_date": "2021-07-01", "paid_at": "2021-07-01", "is_paid": True}
    versions = [
        *[invoice(k, 1, "2021-06-01", client=7, **good) for k in (1, 2)],
        invoice(10, 1, "2022-03-01", client=7, is_closed=True, is_approved=False),
        invoice(11, 1, "2022-03-01", client=7, is_closed=True),
        invoice(12, 2, "2022-03-01", client=8, is_closed=True, is_approved=None),
        invoice(13, 1, "2022-03-01", client=7),
        invoice(14, 1, "2022-03-01", client=7, is_closed=None),
    ]
    root = write_book(spark, tmp_path, payment_request_versions=versions, partner_versions=[partner(1), partner(2)])
    found = {r.payment_request_id: tuple(r)[1:] for r in O.closed_invoice_decisions(spark, root).collect()}
    assert found == {
        10: (100.0, "rejected", "Pass", "Auto Approve"),
        11: (100.0, "written off", "Pass", "Auto Approve"),
        12: (100.0, "rejected", "Pass", "Manual review"),
    }
    totals = Store(spark, root).load("closed_invoices").collect()
    assert sorted(map(tuple, totals)) == [("rejected", "Auto Approve", 1, 100.0), ("rejected", "Manual review", 1, 100.0), ("written off", "Auto Approve", 1, 100.0)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for k, x in enumerate(a, 1):
        before, row = row, [k]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_missed_agencies_match_a_comparison_of_all_pairs(spark, tmp_path):
    agencies = ["agency.example", "Talent.example ", "sociable", "ab", "é.example"]
    domains = ["agency.example", "AGENCY.example", " agency.example ", "agncy.example", "agencyy.example", "agency.exampla", "gaency.example", "tallent.example"]
    domains += ["sociable.com", "sociible.org", "sociable", "b.com", "", " ", "e.example", "x@agency.example", "talent.example", "far.example"]
    emails = [f"pay@{d}" for d in domains] + [None, "agency.example", "a@b@"]
    versions = [invoice(k, 1, "2022-01-01", payer_email_address=e) for k, e in enumerate([*emails, *emails[:5]])]
    lists = [{"domain": a, "list_name": "agency_excluded", "added_on": dt.date(2021, 1, 1)} for a in [*agencies, agencies[0]]]
    root = write_book(spark, tmp_path, payment_request_versions=versions, domain_lists=lists)
    counts = defaultdict(int)
    for email in [*emails, *emails[:5]]:
        if email and "@" in email and email.split("@")[1] not in agencies and email.split("@")[-1].strip(" "):
            counts[email.split("@")[-1].strip(" ").lower()] += 1
    expected = []
    for payer, count in counts.items():
        for agency in {a.strip(" ").lower() for a in agencies}:
            distance = edits(payer if "." in agency else payer.split(".")[0], agency)
            if distance <= 1:
                expected.append((payer, agency, distance, count, 100.0 * count))
    same_rows([tuple(r) for r in P.missed_agency_payers(spark, root).collect()], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_client_defaults_match_a_plain_loop(spark, scale):
    rows = Q.current_versions(Backtest(spark, data_dir(scale)).tables.requests).where("is_approved and not is_closed and not is_paid").collect()
    clients, partners = defaultdict(list), defaultdict(list)
    for r in rows:
        old = (dt.date(2022, 7, 1) - r.created_at.date()).days > 90
        partners[r.partner_id].append((r.amount_requested_cent, old, r.invoiced_customer_id))
        clients[r.invoiced_customer_id].append((r.amount_requested_cent, r.partner_id))

    def cut(debts, client=None):
        whole = sum(c for c, _, _ in debts)
        return whole != 0 and sum(c for c, old, of in debts if old or (client is not None and of == client)) / whole > 0.15

    expected = []
    for client, owed in clients.items():
        if client is not None:
            own = {p for _, p in owed}
            hit = [p for p in own if cut(partners[p], client) and not cut(partners[p])]
            expected.append((client, sum(c for c, _ in owed) / 100, len(own), len(hit), sum(c for p in hit for c, _, _ in partners[p]) / 100))
    same_rows([tuple(r) for r in P.client_default_impact(spark, data_dir(scale)).collect()], expected)


def test_score_drift_reads_new_months_only(spark, tmp_path):
    draw = np.random.default_rng(2)
    months = [(dt.datetime(2021, 12, 5), draw.random(3000)), (dt.datetime(2022, 1, 5), draw.random(3000) ** 2), (dt.datetime(2022, 3, 1), np.full(50, 0.5))]

    def score(number, value, moment):
        return {"payment_request_id": number, "model_probability": value, "model_version": "v1", "scored_at": moment}

    rows = [score(k, float(v), moment) for moment, values in months for k, v in enumerate(values)]
    odd = [rows[0], score(1, None, day("2022-01-05")), score(1, 1.5, day("2022-01-05")), score(1, -0.1, day("2022-02-05"))]
    root = write_book(spark, tmp_path, invoice_model_scores=[r for r in rows + odd if r["scored_at"] < day("2022-03-01")])
    assert [r.score_count for r in sorted(S.model_score_drift(spark, root).collect())] == [3000, 3000]
    write_book(spark, tmp_path, invoice_model_scores=[r for r in rows + odd if r["scored_at"] >= day("2022-01-01")])  # December is gone
    found = sorted(S.model_score_drift(spark, root).collect())
    assert [(r.month, r.score_count) for r in found] == [(dt.date(2021, 12, 1), 3000), (dt.date(2022, 1, 1), 3000), (dt.date(2022, 3, 1), 50)]
    assert found[0].drift is None
    for (_, before), (_, now), row in zip(months[:-1], months[1:], found[1:], strict=True):
        points = np.concatenate([before, now])
        exact = max(abs((before <= x).mean() - (now <= x).mean()) for x in points)
        assert abs(row.drift - exact) < 0.01
        assert np.quantile(now, 0.49) <= row.median_probability <= np.quantile(now, 0.51)
