"""The policy grid against one backtest per policy, and the bound search's choice."""

from __future__ import annotations

from conftest import data_dir
from compare import same_rows
from tallyback.operators import history as H
from tallyback.plans import grid as G
from tallyback.plans.backtest import Backtest
from tallyback.policy import Policy


def _single(spark, root, policy):
    bt = Backtest(spark, root, policy)
    loss = {r.auto_decision: r for r in bt.decision_loss_rates("amount").collect()}
    every = {}
    for r in bt.decision_outcomes("amount").collect():
        n, v = every.get(r.auto_decision, (0, 0.0))
        every[r.auto_decision] = (n + r.request_count, v + r.total_volume)
    return loss, every


def test_grid_matches_one_backtest_per_policy(spark):
    root = data_dir("odd")
    base = Policy()
    policies = [
        base,
        base.replace(bucket_bounds=(0.05, 0.10, 1.01), client_dpc90_max=0.5),
        base.replace(partner_track_lag=30, client_track_lag=30, history_minimum=0),
    ]
    report = G.grid_report(spark, root, policies).collect()
    for i, p in enumerate(policies):
        loss, every = _single(spark, root, p)
        rows = {r.auto_decision: r for r in report if r.policy_id == i}
        assert set(rows) == set(every)
        for decision, r in rows.items():
            n, v = every[decision]
            assert r.request_count == n
            same_rows([(r.total_volume,)], [(v,)], rel=1e-9)
            m = loss.get(decision)
            if m is None:
                assert r.matured_count == 0
            else:
                assert r.matured_count == m.request_count
                same_rows(
                    [(r.matured_volume, r.dpd30_rate, r.dpd60_rate)], [(m.total_volume, m.dpd30_rate, m.dpd60_rate)]
                )


def test_bound_search_picks_the_best_candidate_meeting_the_target(spark):
    root = data_dir("sf0.001")
    rows = G.tune_segment_bounds(spark, root, steps=(0.1, 0.2, 0.4)).collect()
    assert len(rows) == 1 + 3
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) <= 1
    ok = [r for r in rows if r.meets_target]
    assert ok, "the base policy always meets its own rate"
    if chosen:
        best = min(r.auto_dpd30_rate if r.auto_dpd30_rate is not None else float("inf") for r in ok)
        c = chosen[0].auto_dpd30_rate
        assert (c if c is not None else float("inf")) == best


def test_policies_that_differ_in_lags_share_one_pass_over_the_history(spark, monkeypatch):
    passes, visible = [], H.visible_versions
    monkeypatch.setattr(H, "visible_versions", lambda *args, **kwargs: passes.append(args) or visible(*args, **kwargs))
    policies = [Policy(), Policy(partner_track_lag=30, client_track_lag=20), Policy(partner_track_lag=10)]
    assert {r.policy_id for r in G.grid_report(spark, data_dir("sf0.001"), policies).collect()} == {0, 1, 2}
    assert len(passes) == 1
