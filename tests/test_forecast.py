"""The payment forecast: small books, and a later feed that shows what was paid."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from book import invoice, write_book
from conftest import data_dir
from tallyback.plans.forecast import LATE_KNOTS, forecast_open_payments, hats, payments, usual_delays
from tallyback.sources.store import Store
from tallyback.sources.tables import Tables

#: Squared errors of the forecast, and of each past-due bucket's share three months earlier.
ERRORS_SQL = """
WITH versions AS (SELECT *, payment_request_id AS id FROM read_parquet('{root}/payment_request_versions.parquet')),
late AS (SELECT id, least(greatest(floor(date_diff('day', due_date, DATE '{past}') / 30), -1), 3) AS bucket FROM versions
  WHERE dbt_valid_from <= '{past}' AND (dbt_valid_to IS NULL OR dbt_valid_to > '{past}') AND is_approved AND NOT is_closed AND NOT is_paid),
known AS (SELECT id, min(dbt_valid_from) AS paid FROM versions WHERE is_paid GROUP BY id),
shares AS (SELECT bucket, avg(coalesce(paid <= TIMESTAMP '{past}' + INTERVAL {days} DAY, false)::INT) AS share FROM late LEFT JOIN known USING (id) GROUP BY bucket),
fed AS (SELECT payment_request_id AS id, min(changed_at) AS paid FROM read_parquet('{root}/request_changes.parquet') WHERE is_paid GROUP BY id),
now AS (SELECT DISTINCT id, least(greatest(floor(date_diff('day', due_date, DATE '2022-07-01') / 30), -1), 3) AS bucket FROM versions WHERE dbt_valid_to IS NULL),
judged AS (SELECT chance, share, coalesce(paid < TIMESTAMP '2022-07-01' + INTERVAL {days} DAY, false)::INT AS truth
  FROM forecast JOIN now USING (id) JOIN shares ON shares.bucket IS NOT DISTINCT FROM now.bucket LEFT JOIN fed USING (id))
SELECT avg((chance - truth) ** 2), avg((share - truth) ** 2) FROM judged
"""


def test_forecast_beats_the_shares_of_past_due_buckets(spark):
    root = data_dir("sf0.01")
    found = forecast_open_payments(spark, root).toPandas()
    assert found.payment_request_id.is_unique and len(found) > 500
    assert ((found.paid_30 <= found.paid_60) & (found.paid_60 <= found.paid_90)).all()
    for days in (30, 60, 90):
        forecast = found[["payment_request_id", f"paid_{days}"]].set_axis(["id", "chance"], axis=1)
        con = duckdb.connect()
        con.register("forecast", forecast)
        error, base = con.sql(ERRORS_SQL.format(root=root, past="2022-04-01", days=days)).fetchall()[0]
        assert error < base


def test_only_payments_known_by_the_month_shape_a_payers_usual_delay(spark, tmp_path):
    rows = [invoice(k, 1, "2022-01-01", client=7, due_date="2022-01-10", is_paid=True, dbt_valid_from=f"2022-{m}-14") for k, m in ((1, "01"), (2, "01"), (3, "03"))]
    rows.append(rows[0] | {"dbt_valid_from": dt.datetime(2022, 5, 1)})
    root = write_book(spark, tmp_path, payment_request_versions=rows)
    paid = payments(Tables(spark, root).requests)
    found = {str(r.month_start): r.usual for r in usual_delays(paid, dt.date(2021, 12, 1), dt.date(2022, 5, 1)).collect()}
    late = 4 + 4 + 63
    assert found == {"2022-02-01": 8 / 5, "2022-03-01": 8 / 5, "2022-04-01": late / 6, "2022-05-01": late / 6}


def test_odd_open_invoices_have_chances(spark, tmp_path):
    old = [
        v
        for k in range(40)
        for v in (
            invoice(k, 1, "2022-01-05", due_date="2022-02-20", dbt_valid_to="2022-02-25"),
            invoice(k, 1, "2022-01-05", due_date="2022-02-20", dbt_valid_from="2022-02-25", is_paid=k % 4 > 0),
        )
    ]
    odd = [invoice(100, 1, "2022-06-01"), invoice(101, 2, "2022-06-01", due_date="1999-01-01"), invoice(102, 3, "2022-06-30", due_date="2099-01-01"), invoice(103, 3, "2022-06-30", is_approved=None)]
    odd[0]["invoiced_customer_id"] = None
    root = write_book(spark, tmp_path, payment_request_versions=[*old, *odd, odd[1]])
    found = {r.payment_request_id: r[1:] for r in forecast_open_payments(spark, root).collect()}
    assert set(found) == {*range(0, 40, 4), 100, 101, 102}
    assert all(0 <= a <= b <= c <= 1 for a, b, c in found.values())
    report = {r.days: r.expected_amount for r in Store(spark, root).load("expected_payments").collect()}
    assert report == {days: pytest.approx(100 * sum(r[k] for r in found.values())) for k, days in enumerate((30, 60, 90))}


def test_without_earlier_months_every_chance_is_even(spark, tmp_path):
    root = write_book(spark, tmp_path, payment_request_versions=[invoice(1, 1, "2022-06-20")])
    assert [tuple(r) for r in forecast_open_payments(spark, root).collect()] == [(1, 0.5, 0.75, 0.875)]
    assert forecast_open_payments(spark, write_book(spark, tmp_path / "none")).collect() == []


def test_weights_lie_on_the_knots_around_a_value(spark):
    weights = spark.range(1).select(hats(F.lit(-67), LATE_KNOTS), hats(F.lit(9999), LATE_KNOTS), hats(F.lit(None).cast("int"), LATE_KNOTS)).first()
    assert weights[0][:3] == pytest.approx([0.7, 0.3, 0])
    assert weights[1][-2:] == [0, 1]
    assert sum(weights[2]) == 0
