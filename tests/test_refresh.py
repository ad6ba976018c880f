"""History sums that follow the change feed, against sums built anew from all versions."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from conftest import data_dir
from tallyback.operators import history as H
from tallyback.plans import refresh as R
from tallyback.policy import Policy


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_exposure_matches_sql(spark, duck, scale):
    root = data_dir(scale)
    assert_same_rows(R.refreshed_exposure(spark, root), duck(root).sql(R.REFRESHED_EXPOSURE_SQL))


def refreshed(spark, root):
    names = H.measure_names(R.specs_of(Policy()))
    return [tuple(r) for r in R.totals(R.refreshed_days(spark, root), names).collect()]
