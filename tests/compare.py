"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    """Same multiset of rows; doubles equal to a relative tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in left], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in right], key=_key)
    assert len(a) == len(b), f"{len(a)} rows on the left, {len(b)} on the right"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (ra, rb)
                else:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-12), (ra, rb)
            else:
                assert va == vb, (ra, rb)


def assert_same_rows(spark_df, duck_rel, rel: float = 1e-9) -> None:
    """A Spark DataFrame and a DuckDB relation hold the same columns and rows."""
    assert spark_df.columns == list(duck_rel.columns), (spark_df.columns, list(duck_rel.columns))
    same_rows([tuple(r) for r in spark_df.collect()], duck_rel.fetchall(), rel)
