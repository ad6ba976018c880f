"""Monitoring jobs against DuckDB: exact SQL, and bounds for the approximate ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tallyback.operators.sequence import rank_all

SCALES = os.environ.get("TALLYBACK_TEST_SCALES", "odd,sf0.001").split(",")


def test_equal_scores_are_ranked_by_id_over_all_tasks(spark):
    rows = spark.createDataFrame([(k * 7919 % 5003, 0.5 if k % 3 else k / 10_000) for k in range(5003)], "id long, score double")
    ranked = rank_all(rows, ["score", "id"], "rank", "n").collect()
    expected = sorted((r.score, r.id) for r in ranked)
    assert [(r.score, r.id) for r in sorted(ranked, key=lambda r: r.rank)] == expected
    assert [r.rank for r in sorted(ranked, key=lambda r: r.rank)] == list(range(1, 5004))
    assert {r.n for r in ranked} == {5003}
