"""Each backtest job against its plain DuckDB SQL over the same tables.

The SQL forms every history pair and picks versions with ``row_number``; the
Spark jobs compute the same values with range aggregates and as-of joins.  The
odd tables (nulls, repeated rows, repeated keys) and the smallest scale are
checked here; ``TALLYBACK_TEST_SCALES`` may name more folders.
"""

from __future__ import annotations

import os

import pytest

from book import invoice, write_book
from compare import assert_same_rows
from conftest import data_dir
from tallyback.operators.history import visible_versions
from tallyback.plans import queries as Q
from tallyback.plans import sql as S
from tallyback.policy import Policy
from tallyback.sources.tables import Tables

JOBS = [
    (Q.build_cohort, S.BUILD_COHORT_SQL),
    (Q.label_payment_outcomes, S.LABEL_PAYMENT_OUTCOMES_SQL),
    (Q.agency_payer_exclusions, S.AGENCY_PAYER_EXCLUSIONS_SQL),
    (Q.free_mail_payer_flags, S.FREE_MAIL_PAYER_FLAGS_SQL),
    (Q.matured_cohort, S.MATURED_COHORT_SQL),
    (Q.cohort_volume_by_label, S.COHORT_VOLUME_BY_LABEL_SQL),
    (Q.partner_state_at_request, S.PARTNER_STATE_AT_REQUEST_SQL),
    (Q.partner_exposure, S.PARTNER_EXPOSURE_SQL),
    (Q.partner_aging, S.PARTNER_AGING_SQL),
    (Q.partner_delinquency, S.PARTNER_DELINQUENCY_SQL),
    (Q.partner_limit, S.PARTNER_LIMIT_SQL),
    (Q.client_exposure, S.CLIENT_EXPOSURE_SQL),
    (Q.client_aging, S.CLIENT_AGING_SQL),
    (Q.client_delinquency, S.CLIENT_DELINQUENCY_SQL),
    (Q.client_limit, S.CLIENT_LIMIT_SQL),
    (Q.single_partner_exposure, S.SINGLE_PARTNER_EXPOSURE_SQL),
    (Q.partner_track_record, S.PARTNER_TRACK_RECORD_SQL),
    (Q.client_track_record, S.CLIENT_TRACK_RECORD_SQL),
    (Q.partner_segment, S.PARTNER_SEGMENT_SQL),
    (Q.client_segment, S.CLIENT_SEGMENT_SQL),
    (Q.segment_by_approved_count, S.SEGMENT_BY_APPROVED_COUNT_SQL),
    (Q.hardcut_checks, S.HARDCUT_CHECKS_SQL),
    (Q.final_decision, S.FINAL_DECISION_SQL),
    (Q.decision_outcomes, S.DECISION_OUTCOMES_SQL),
    (Q.decision_loss_rates, S.DECISION_LOSS_RATES_SQL),
    (Q.decision_outcomes_by_amount, S.DECISION_OUTCOMES_BY_AMOUNT_SQL),
    (Q.decision_loss_rates_by_amount, S.DECISION_LOSS_RATES_BY_AMOUNT_SQL),
    (Q.hardcut_report, S.HARDCUT_REPORT_SQL),
    (Q.segment_matrix_counts, S.SEGMENT_MATRIX_COUNTS_SQL),
    (Q.cohort_partner_summary, S.COHORT_PARTNER_SUMMARY_SQL),
    (Q.stage_coverage, S.STAGE_COVERAGE_SQL),
    (Q.approval_override, S.APPROVAL_OVERRIDE_SQL),
]

SCALES = os.environ.get("TALLYBACK_TEST_SCALES", "odd,sf0.001").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, duck, run_of, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root, run_of(root)), duck(root).sql(sql))


@pytest.mark.parametrize("scale", SCALES)
def test_single_credits_match_sql(spark, duck, scale):
    root = data_dir(scale)
    assert_same_rows(Q.partner_exposure_global_scope(spark, root), duck(root).sql(S.PARTNER_EXPOSURE_GLOBAL_SCOPE_SQL))


def test_jobs_read_changed_inputs(spark, tmp_path):
    root = f"file://{write_book(spark, tmp_path, payment_request_versions=[invoice(1, 1, '2022-03-01')])}"
    assert Q.build_cohort(spark, root).count() == 1
    write_book(spark, tmp_path, payment_request_versions=[invoice(k, 1, "2022-03-01") for k in (1, 2, 3)])
    assert Q.build_cohort(spark, root).count() == 3


def test_scans_leave_out_what_no_decision_sees(spark, capsys):
    versions = Tables(spark, data_dir("sf0.001")).requests
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    visible_versions(versions, Policy().end_day).explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    plan = capsys.readouterr().out
    assert "LessThan(dbt_valid_from,2022-04-15" in plan
    assert "LessThan(created_at,2022-04-15" in plan
    assert "description" not in plan
    assert plan.count("Exchange") == 1
