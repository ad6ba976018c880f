"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyback.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a required column or holds one with another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail before any row is read when a declared column is missing or mistyped.

    Only the schema is inspected (a metadata operation), so a bad source stops
    the job before anything is written.  Extra columns are allowed.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one Parquet table from ``root`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    if validate and name in SCHEMAS:
        check_schema(df, SCHEMAS[name], name)
    return df


class Tables:
    """The inputs of a backtest, read lazily from one folder of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def use(self, name: str, df: DataFrame) -> "Tables":
        """Serve ``df`` as table ``name`` instead of reading it, e.g. a table merged from a feed."""
        self._cache[name] = df
        return self

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def requests(self) -> DataFrame:
        return self.get("payment_request_versions")

    @property
    def partners(self) -> DataFrame:
        return self.get("partner_versions")

    @property
    def scores(self) -> DataFrame:
        return self.get("invoice_model_scores")

    @property
    def changes(self) -> DataFrame:
        return self.get("request_changes")

    @property
    def balances(self) -> DataFrame:
        return self.get("partner_balances")

    @property
    def domains(self) -> DataFrame:
        return self.get("domain_lists")
