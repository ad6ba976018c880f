"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tallyback.plans.backtest import Backtest
from tallyback.session import build_session

TABLES = [
    "payment_request_versions",
    "partner_versions",
    "invoice_model_scores",
    "request_changes",
    "partner_balances",
    "domain_lists",
]


def data_dir(name: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    return {}


@pytest.fixture
def duck(duck_cache):
    def get(root: str) -> duckdb.DuckDBPyConnection:
        if root not in duck_cache:
            duck_cache[root] = duck_for(root)
        return duck_cache[root]

    return get


@pytest.fixture(scope="session")
def run_of(spark):
    """One backtest for each folder of inputs, whose stages the tests share."""
    runs: dict[str, Backtest] = {}

    def get(root: str) -> Backtest:
        return runs.setdefault(root, Backtest(spark, root))

    return get
