"""Data-quality jobs against their DuckDB SQL, and the numbering and score merge on built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import assert_same_rows
from conftest import data_dir
from tallyback.operators import scores as SC
from tallyback.operators.sequence import sequence_within
from tallyback.plans import quality as QL
from tallyback.sources.store import Store

JOBS = [
    (QL.current_request_versions, QL.CURRENT_REQUEST_VERSIONS_SQL),
    (QL.request_state_as_of, QL.REQUEST_STATE_AS_OF_SQL),
    (QL.request_sequence, QL.REQUEST_SEQUENCE_SQL),
    (QL.version_chain_audit, QL.VERSION_CHAIN_AUDIT_SQL),
    (QL.partner_chain_audit, QL.PARTNER_CHAIN_AUDIT_SQL),
    (QL.backdated_invoices, QL.BACKDATED_INVOICES_SQL),
    (QL.orphan_partner_requests, QL.ORPHAN_PARTNER_REQUESTS_SQL),
    (QL.latest_model_scores, QL.LATEST_MODEL_SCORES_SQL),
    (QL.model_score_audit, QL.MODEL_SCORE_AUDIT_SQL),
    (QL.ingest_request_versions, QL.INGEST_REQUEST_VERSIONS_SQL),
    (QL.ingest_partner_versions, QL.INGEST_PARTNER_VERSIONS_SQL),
]

SCALES = os.environ.get("TALLYBACK_TEST_SCALES", "odd,sf0.001").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, duck, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root).sql(sql))


def test_sequence_spans_days_and_ties(spark):
    t = dt.datetime
    rows = [
        (1, 7, t(2022, 1, 1, 9)),
        (2, 7, t(2022, 1, 1, 9)),
        (3, 7, t(2022, 1, 3, 8)),
        (4, 7, None),
        (5, 8, t(2022, 1, 2)),
        (6, 7, t(2021, 12, 31, 23, 59)),
    ]
    df = spark.createDataFrame(rows, "id long, key long, ts timestamp_ntz")
    got = {r.id: r.seq for r in sequence_within(df, "key", "ts", "id").collect()}
    assert got == {4: 1, 6: 2, 1: 3, 2: 4, 3: 5, 5: 1}


def test_score_merge_is_independent_of_batches(spark):
    t = dt.datetime
    rows = [
        (1, 0.2, "v1", t(2022, 1, 1)),
        (1, 0.9, "v2", t(2022, 2, 1)),
        (1, None, "v2", t(2022, 2, 1)),
        (2, None, "v1", t(2022, 1, 5)),
        (2, 0.4, "v1", t(2022, 1, 4)),
        (3, 0.1, "v1", t(2022, 1, 1)),
        (3, 0.1, "v1", t(2022, 1, 1)),
    ]
    feed = spark.createDataFrame(rows, "payment_request_id long, model_probability double, model_version string, scored_at timestamp_ntz")
    whole = sorted(SC.latest_scores(feed).collect())
    first = SC.merge_scores(None, feed.where("scored_at < '2022-01-20'"))
    both = SC.merge_scores(first, feed.where("scored_at >= '2022-01-20'"))
    assert sorted(both.collect()) == whole
    assert {r.payment_request_id: r.model_probability for r in whole} == {1: 0.9, 2: None, 3: 0.1}
    assert {r.payment_request_id: r.distinct_scores for r in SC.rescored_ids(feed).collect()} == {1: 3, 2: 2}


def test_ingest_stops_on_a_mistyped_column(spark, tmp_path):
    from tallyback.sources.tables import SchemaMismatch

    bad = spark.createDataFrame([(1, "x")], "partner_id string, partner_name string")
    bad.write.parquet(str(tmp_path / "partner_versions.parquet"))
    with pytest.raises(SchemaMismatch):
        QL.ingest_partner_versions(spark, str(tmp_path))


def test_ingest_quarantines_with_a_reason(spark, tmp_path):
    t = dt.datetime
    rows = [
        (1, "a", t(2022, 1, 1), True, "standard", t(2022, 1, 1), None),
        (1, "a", t(2022, 1, 1), True, "standard", t(2022, 1, 1), None),
        (2, "b", None, False, None, t(2022, 1, 1), None),
        (3, "c", t(2022, 1, 1), None, None, t(2022, 2, 1), t(2022, 2, 1)),
    ]
    df = spark.createDataFrame(
        rows,
        "partner_id long, partner_name string, created_at timestamp_ntz, is_suspended boolean, "
        "payment_request_approval_policy string, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz",
    )
    df.write.parquet(str(tmp_path / "partner_versions.parquet"))
    clean = QL.ingest_partner_versions(spark, str(tmp_path))
    assert [r.partner_id for r in clean.collect()] == [1]
    refused = Store(spark, str(tmp_path)).load("partner_versions_quarantine")
    assert {r.partner_id: r.reason for r in refused.collect()} == {2: "null created_at", 3: "dbt_valid_to not after dbt_valid_from"}
