"""Tables kept in parts: what a write replaces, and what a stop leaves behind."""

from __future__ import annotations

import pytest
from tallyback.sources.parts import PartedTable
from tallyback.sources.store import Store
from tallyback.sources.tables import Tables


def rows_of(table, spark):
    schema = spark.createDataFrame([], "id long, text string").schema
    return sorted(map(tuple, table.read(schema).collect()))


def test_a_write_replaces_the_named_parts_only(spark, tmp_path):
    table = PartedTable(Store(spark, str(tmp_path)), "letters")
    assert not table.exists() and table.mark() is None and rows_of(table, spark) == []
    table.replace(spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], "id long, text string, part long"))
    before = table.folders()
    table.replace(spark.createDataFrame([(2, "B", 2), (4, "d", 4)], "id long, text string, part long"), over=[2, 3], mark=7)
    after = table.folders()
    assert rows_of(table, spark) == [(1, "a"), (2, "B"), (4, "d")]
    assert after[1] == before[1] and after[2] != before[2] and set(after) == {1, 2, 4}
    assert table.mark() == 7
    table.replace(spark.createDataFrame([], "id long, text string, part long"), mark=8)
    assert rows_of(table, spark) == [] and table.mark() == 8
