"""Rules at their boundaries, with results worked out by hand.

Every case has a partner and a client of its own. Its cohort invoice is created on 10 March
2022 and has the partner's number times 100; the other invoices are its history.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from book import invoice, partner, write_book
from tallyback.operators.history import visible_versions
from tallyback.plans import queries as Q
from tallyback.plans.backtest import Backtest
from tallyback.sources.tables import Tables

NOW = "2022-03-10 12:00:00"


def case(number: int, *history: dict) -> list[dict]:
    own = [h | {"payment_request_id": number * 100 + k, "partner_id": number, "invoiced_customer_id": number + 1000} for k, h in enumerate(history, 1)]
    return [invoice(number * 100, number, NOW), *own]


def past(created: str, cents: int = 10_000, **other) -> dict:
    return invoice(0, 0, created, amount_requested_cent=cents, **other)


INVOICES = [
    # outcome labels at the clock, 30 June 2022
    invoice(1, 900, "2022-01-10", due_date="2022-01-31", paid_at="2022-03-01", is_paid=True),
    invoice(2, 900, "2022-01-10", due_date="2022-01-31", paid_at="2022-03-02", is_paid=True),
    invoice(3, 900, "2022-01-10"),
    invoice(4, 900, "2022-04-01"),
    invoice(5, 900, "2022-04-02"),
    # the window's last moment, and payers
    invoice(11, 901, "2022-04-15 00:00:00"),
    invoice(12, 901, "2022-04-15 00:00:01"),
    invoice(13, 901, NOW, payer_email_address=None),
    invoice(14, 901, NOW, payer_email_address="x@AGENCY.example"),
    invoice(15, 901, NOW, payer_email_address="x@agency.example"),
    invoice(16, 901, NOW, payer_email_address="no address"),
    *case(20, past("2022-01-04")),
    *case(21, past("2022-01-03")),
    *case(22, past("2022-01-09")),
    *case(23, past("2022-01-08")),
    *case(24, past("2022-03-01", due_date="2022-03-10")),
    *case(25, past("2022-03-01", due_date="2022-03-11")),
    *case(26, *[past("2022-02-01", due_date="2022-03-09")] * 3, past("2022-02-01", due_date="2022-03-15")),
    *case(27, past("2021-11-01", 200)),
    *case(28, past("2021-11-01", 201)),
    *case(29, past("2021-11-01", 8500), past("2021-11-01", 1500, due_date="2021-12-01")),
    *case(30, past("2021-11-01", 7000), past("2021-11-01", 3000, due_date="2021-12-01")),
    *case(31, past("2022-02-01", 8500), past("2021-11-30", 1500)),
    *case(32, past("2022-02-01", 8499), past("2021-11-30", 1501)),
    *case(33, past("2021-11-30")),
    *case(34),
    *case(35, past("2021-10-01", due_date="2021-10-31", dbt_valid_to="2021-10-11"), past("2021-12-01", dbt_valid_to="2022-01-01")),
    *case(36),
]
PARTNERS = [
    *[partner(n) for n in range(20, 33)],
    partner(33, since="2022-03-09", suspended=True),
    partner(34, until="2022-03-10"),
    partner(34, since="2022-03-10", suspended=True),
    partner(35, until="2022-01-01", policy="always_manual_review"),
    partner(36, policy="always_manual_review"),
]
DOMAINS = [{"domain": "agency.example", "list_name": "agency_excluded", "added_on": dt.date(2021, 1, 1)}]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    root = write_book(spark, tmp_path_factory.mktemp("book"), payment_request_versions=INVOICES, partner_versions=PARTNERS, domain_lists=DOMAINS)
    run = Backtest(spark, root)

    def rows(job):
        return {r.payment_request_id: r for r in job(spark, root, run).collect()}

    return rows


def test_cohort_and_outcome_labels(found):
    rows = found(Q.build_cohort)
    assert [rows[k].dpd30 for k in (1, 2, 3)] == [0, 1, 0]
    assert [rows[k].dpc90 for k in (4, 5)] == [1, 0]
    assert {k for k in range(11, 17) if k in rows} == {11, 13, 14, 16}


def test_track_records_start_after_their_lag(found):
    partners, clients = found(Q.partner_track_record), found(Q.client_track_record)
    assert [partners[k].total_requested for k in (2000, 2100)] == [None, 100]
    assert [clients[k].total_requested for k in (2200, 2300)] == [None, 100]


def test_a_last_version_that_ended_stays_visible(found):
    assert found(Q.partner_exposure)[3500].total_requested == 200
    assert found(Q.partner_state_at_request)[3500].payment_request_approval_policy == "always_manual_review"


def test_delinquency_and_limits(found):
    rows = found(Q.partner_delinquency)
    assert [(rows[k].dpd0_count, rows[k].dpd0_plus_rate) for k in (2400, 2500, 2600)] == [(1, 1.0), (0, 0.0), (3, 0.75)]
    assert found(Q.partner_aging)[2500].dpc90_rate is None
    assert found(Q.partner_limit)[2600].limit_with_history == 50_000
    assert found(Q.client_limit)[2600].limit_with_history == 0


def test_segments(found):
    rows = found(Q.partner_segment)
    expected = {2700: "No History", 2800: "Bucket 1", 2900: "Bucket 2", 3000: "Bucket 3"}
    assert {k: rows[k].partner_segmentation for k in expected} == expected


def test_first_failing_rule(found):
    rows = found(Q.hardcut_checks)
    expected = {3100: "Pass", 3200: "current_dpc90_rate_check_client", 3300: "partner_suspended_check", 3400: "Pass", 3500: "current_dpc90_rate_check_client", 3600: "partner_always_manual_check"}
    assert {k: rows[k].hardcut_check for k in expected} == expected


def test_all_rules_features_has_the_same_values(found):
    rows = found(Q.all_rules_features)
    assert len(rows[2600]) == 31
    row = rows[2600]
    assert (row.total_outstanding_partner, row.limit_with_history_partner, row.limit_with_history_client) == (400, 50_000, 0)
    assert (row.amount, row.model_probability, row.is_suspended) == (100, None, False)


def test_history_credited_to_the_latest_invoice_only(spark, tmp_path):
    amounts = {1: ("2021-12-01", 1, 100), 2: ("2022-02-01", 1, 200), 3: ("2022-03-01", 1, 400), 4: ("2022-02-10", 2, 50)}
    book = [invoice(k, p, created, amount_requested_cent=100 * a) for k, (created, p, a) in amounts.items()]
    root = write_book(spark, tmp_path, payment_request_versions=book, partner_versions=[partner(1)])
    assert {r.payment_request_id: r.total_requested for r in Q.partner_exposure(spark, root).collect()} == {2: 100, 3: 300, 4: None}
    written = Q.partner_exposure_global_scope(spark, root).collect()
    assert {r.payment_request_id: r.total_requested for r in written} == {2: None, 3: 300, 4: None}
    decided = {r.payment_request_id: r for r in Q.written_crediting_decisions(spark, root).collect()}
    assert {k: r.total_outstanding_client for k, r in decided.items()} == {2: None, 3: 300, 4: None}


def test_dormant_rules(spark, tmp_path):
    book = [invoice(k, k, NOW) for k in (1, 2, 3)]
    scores = [{"payment_request_id": k, "model_probability": p, "model_version": "v", "scored_at": dt.datetime(2022, 3, 1)} for k, p in ((1, 0.5), (2, 0.51))]
    balances = [{"partner_id": k, "balance_date": d, "open_balance_usd": b} for k, d, b in ((1, dt.date(2022, 2, 28), 50.0), (2, dt.date(2022, 2, 28), 50.5), (3, dt.date(2022, 3, 10), 99.0))]
    root = write_book(spark, tmp_path, payment_request_versions=book, invoice_model_scores=scores, partner_balances=balances)
    run = Backtest(spark, root)
    assert {r.payment_request_id: r.hardcut_check_with_model for r in Q.model_score_cut(spark, root, run).collect()} == {1: "Pass", 2: "Model_cut_Fail", 3: "Pass"}
    assert {r.payment_request_id: r.partner_overdraft_check for r in Q.partner_overdraft_check(spark, root, run).collect()} == {1: "Pass", 2: "Fail", 3: "Pass"}


def test_the_whole_run_reports_on_matured_invoices(spark, tmp_path):
    # The two lowest ids are left out of the reports.
    book = [invoice(k, k, NOW, due_date="2022-04-01", amount_requested_cent=100 * k) for k in (1, 2, 30, 40)]
    book[2] |= {"paid_at": dt.datetime(2022, 4, 2), "is_paid": True}
    root = write_book(spark, tmp_path, payment_request_versions=book)
    assert [tuple(r) for r in Q.policy_backtest_run(spark, root).collect()] == [("Manual review", 40 / 70, 40 / 70, 0.7, 2)]


def test_histories_are_dealt_to_several_tasks(spark, tmp_path):
    root = write_book(spark, tmp_path, payment_request_versions=[invoice(n, 1, "2022-01-01", client=2) for n in range(200)])
    visible = visible_versions(Tables(spark, root).requests, dt.date(2022, 4, 1))
    assert visible.select(F.spark_partition_id()).distinct().count() > 3
