"""Stored tables are replaced whole, or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyback.sources.store import Store


def test_a_stopped_write_leaves_the_table_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save(spark.range(5), "numbers")
    failing = spark.range(100).repartition(4).select(F.when(F.col("id") == 50, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.save(failing, "numbers")
    later = Store(spark, f"{tmp_path}/")
    assert later.load("numbers").count() == 5
    later.save(later.load("numbers").where("id > 2"), "numbers")
    assert sorted(r.id for r in store.load("numbers").collect()) == [3, 4]
    assert len(store.versions("numbers")) == 2


def test_unknown_tables_and_other_inputs(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a"))
    store.save(spark.range(0), "empty")
    assert store.load("empty").count() == 0
    with pytest.raises(LookupError):
        Store(spark, str(tmp_path / "b")).load("empty")
