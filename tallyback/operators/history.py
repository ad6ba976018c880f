"""Point-in-time aggregates over invoice history, without request x history pairs.

For an incoming invoice created on day ``D`` and a lag ``L`` the visible
history of an entity (its partner or its paying client) is, per history
invoice, the version last in version order among those with
``date(dbt_valid_from) < D - L`` and ``date(created_at) < D - L``.  Every
measure over that history is a sum or a count, possibly restricted by a test
that flips once as ``D`` grows (``age > N``, ``late >= N``).

So instead of pairing each incoming invoice with every history row (quadratic
for a large partner), each version contributes its value over one interval of
decision days:

1. version ``v`` becomes visible at cutoff ``C = a_v + 1`` with
   ``a_v = max(date(valid_from), date(created_at))`` and stops being the chosen
   version of its invoice at the first cutoff at which a later version (in
   version order) is visible: ``min`` of their ``a + 1``.  A window over the
   versions of one invoice finds that end; exact repeated rows make each
   other's interval empty, so they count once;
2. in decision days the interval is shifted by the lag, and a conditional
   measure starts later (``age > N`` from ``created + N + 1``; ``late >= N``
   of an unpaid invoice from ``due + N``; a paid invoice's lateness is fixed);
3. each measure emits ``+value`` at its start and ``-value`` at the end; the
   deltas are summed per (entity, day) with map-side partial aggregation;
4. days before the first decision day are folded into it and days after the
   last are dropped, so an entity has at most one row per decision day however
   many invoices it has; a running sum per entity, with the decision days as
   probe rows, gives every measure on every decision day.

The cost is linear in versions plus entity-days and no task holds more than one
entity's decision days, which keeps a partner holding a third of all rows cheap.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators.groups import spread
from tallyback.policy import Policy

HISTORY_COLUMNS = (
    "payment_request_id",
    "partner_id",
    "invoiced_customer_id",
    "amount_requested_cent",
    "created_at",
    "due_date",
    "paid_at",
    "is_approved",
    "is_paid",
    "is_closed",
    "dbt_valid_from",
    "dbt_valid_to",
)


# Tie-break after (dbt_valid_from, open last, dbt_valid_to) between versions of one invoice.
TIE_BREAK = (
    "is_closed",
    "is_approved",
    "is_paid",
    "paid_at",
    "due_date",
    "amount_requested_cent",
    "created_at",
    "partner_id",
    "invoiced_customer_id",
)


def history_order() -> list[Column]:
    """Ascending total order of the versions of one history invoice (nulls first)."""
    vt = F.col("dbt_valid_to")
    return [F.col("dbt_valid_from"), vt.isNull(), vt, *[F.col(c) for c in TIE_BREAK]]


@dataclasses.dataclass(frozen=True)
class Group:
    """Measures that start on the same decision day and share one end."""

    start: Column
    values: dict[str, Column]


@dataclasses.dataclass(frozen=True)
class Spec:
    """Measure groups evaluated with one lag."""

    lag: int | Column
    groups: list[Group]
    end: Column


#: What invoices are summed by: partners and clients.
SIDES = {"partner": "partner_id", "client": "invoiced_customer_id"}


def visible_versions(versions: DataFrame, last_day: dt.date, sides: tuple[str, ...] = tuple(SIDES), dealt: bool = False) -> DataFrame:
    """Per version and side: its ``entity``, the first cutoff day it is chosen and the first it no longer is.

    Cutoff days are ``D - lag``; a null end means the version stays chosen for ever, and
    versions that are never chosen end no later than they start. Versions that no decision up
    to ``last_day`` can see are left out by the scan. An optional column ``known_at`` is when a
    version was received, if later than its start. One shuffle by invoice serves both sides;
    versions that are ``dealt`` to tasks by invoice already need none.
    """
    last = E.ts_literal(f"{last_day} 00:00:00")
    received = ["known_at"] if "known_at" in versions.columns else []
    v = versions.select(*HISTORY_COLUMNS, *received).where(
        F.col("payment_request_id").isNotNull()
        & (F.col("created_at") < last)
        & (F.col("dbt_valid_from") < last)
        & F.col("amount_requested_cent").isNotNull()
    )
    days = [E.to_day(c) for c in ("dbt_valid_from", "created_at", *received)]
    v = v.withColumn("start_c", F.date_add(F.greatest(*days), 1))
    v = v if dealt else spread(v, "payment_request_id")
    views, latest_first = [], [c.desc() for c in history_order()]
    for side in sides:
        key = SIDES[side]
        later = Window.partitionBy("payment_request_id", key).orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1)
        v = v.withColumn(f"{side}_end", F.min("start_c").over(later))
        views.append(F.struct(F.lit(side).alias("side"), F.col(key).alias("entity"), F.col(f"{side}_end").alias("end_c")))
    columns = [c for c in v.columns if c not in {f"{side}_end" for side in sides}]
    return v.select(*columns, F.inline(F.array(*views))).where("entity is not null")


def _late_start(s: Column, days: int, cond: Column) -> Column:
    """First decision day at which an invoice under ``cond`` is ``days`` past due.

    A paid invoice's lateness is fixed by its payment day; an unpaid one grows
    with the decision day.  A null due date never qualifies.
    """
    paid_day = E.to_day("paid_at")
    fixed = F.when(F.datediff(paid_day, F.col("due_date")) >= days, s)
    growing = F.greatest(s, F.date_add(F.col("due_date"), days))
    return F.when(cond & F.col("due_date").isNotNull(), F.when(paid_day.isNotNull(), fixed).otherwise(growing))


def _shift(c: Column, days: int | Column) -> Column:
    return c if isinstance(days, int) and not days else F.date_add(c, days)


def exposure_spec(policy: Policy, lag: int = 0) -> Spec:
    """Requested, approved and open totals, open balance by age and by lateness."""
    s = _shift(F.col("start_c"), lag)
    e = _shift(F.col("end_c"), lag)
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    amt = F.col("amount_requested_cent").cast("long")
    approved = E.approved_flag()
    opened = E.open_flag()
    groups = [
        Group(
            s,
            {
                "x_n": one,
                "x_req": amt,
                "x_appr_n": F.when(approved, one).otherwise(zero),
                "x_appr": F.when(approved, amt).otherwise(zero),
                "x_open_n": F.when(opened, one).otherwise(zero),
                "x_open": F.when(opened, amt).otherwise(zero),
            },
        )
    ]
    for n in policy.aging_days:
        start = F.when(opened, F.greatest(s, F.date_add(E.to_day("created_at"), n + 1)))
        groups.append(Group(start, {f"x_dpc{n}_n": one, f"x_dpc{n}": amt}))
    for n in policy.delinquency_days:
        groups.append(Group(_late_start(s, n, opened), {f"x_dpd{n}_n": one, f"x_dpd{n}": amt}))
    return Spec(lag, groups, e)


def track_spec(policy: Policy, prefix: str = "t") -> Spec:
    """Seasoned history known some days earlier, by the lag of its side; lateness still measured at D."""
    lag = F.when(F.col("side") == "partner", policy.partner_track_lag).otherwise(policy.client_track_lag)
    s = _shift(F.col("start_c"), lag)
    e = _shift(F.col("end_c"), lag)
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    amt = F.col("amount_requested_cent").cast("long")
    approved = E.approved_flag()
    n = policy.track_late_days
    return Spec(
        lag,
        [
            Group(
                s,
                {
                    f"{prefix}_n": one,
                    f"{prefix}_req": amt,
                    f"{prefix}_appr_n": F.when(approved, one).otherwise(zero),
                    f"{prefix}_appr": F.when(approved, amt).otherwise(zero),
                },
            ),
            Group(_late_start(s, n, approved), {f"{prefix}_late_n": one, f"{prefix}_late": amt}),
        ],
        e,
    )


def measure_names(specs: list[Spec]) -> list[str]:
    names: list[str] = []
    for spec in specs:
        for g in spec.groups:
            names += [k for k in g.values if k not in names]
    return names


def daily_sums(visible: DataFrame, specs: list[Spec], lo: dt.date, hi: dt.date) -> DataFrame:
    """By how much each measure changes per (side, entity, day), days folded into ``[lo, hi]``.

    A task adds up its own versions first, so an entity with many invoices sends a row for each day.
    Each version gives a narrow row for each day on which groups of measures start or end, with a bit for
    each group. Versions that nothing shows, or that end by ``lo``, change nothing and are left out.
    An optional column ``times`` is how often a version counts, below 0 to take it away.
    """
    names = measure_names(specs)
    lo_lit, hi_lit = E.date_literal(lo), E.date_literal(hi)
    seen = F.col("end_c").isNull() | (F.col("start_c") < F.col("end_c"))
    lasting = F.coalesce(F.array_max(F.array(*[s.end for s in specs])) > lo_lit, F.lit(True))
    times = F.col("times") if "times" in visible.columns else F.lit(1)
    starts, moves, deltas = {}, [], {k: F.lit(0).cast("long") for k in names}
    for spec in specs:
        begun = F.lit(0)
        for g in spec.groups:
            name, bit = f"_start{len(starts)}", 1 << len(starts)
            starts[name] = F.when(spec.end.isNull() | (g.start < spec.end), g.start)
            begun = begun + F.when(F.col(name).isNotNull(), bit).otherwise(0)
            moves.append(F.struct(F.col(name).alias("day"), F.lit(bit).alias("groups"), times.alias("sign")))
            for k, v in g.values.items():
                deltas[k] = deltas[k] + F.when(F.col("groups").bitwiseAND(F.lit(bit)) != 0, v.cast("long") * F.col("sign")).otherwise(0)
        moves.append(F.struct(spec.end.alias("day"), begun.alias("groups"), (-times).alias("sign")))
    events = visible.where(seen & lasting).withColumns(starts).select(*visible.columns, F.inline(F.array(*moves)))
    events = events.where((F.col("day") <= hi_lit) & (F.col("groups") != 0)).withColumn("day", F.greatest(F.col("day"), lo_lit))
    return events.groupBy("side", "entity", "day").agg(*[F.sum(v).alias(k) for k, v in deltas.items()])


def running_at(events: DataFrame, probes: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Measure values at each probe (key, day): the sum of deltas up to that day."""
    zero = F.lit(0).cast("long")
    tagged = events.withColumn("_probe", F.lit(0)).unionByName(
        probes.select(key, "day", *[zero.alias(k) for k in names], F.lit(1).alias("_probe"))
    )
    w = Window.partitionBy(key).orderBy("day", "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = spread(tagged, key).select(key, "day", "_probe", *[F.sum(k).over(w).alias(k) for k in names])
    return running.where(F.col("_probe") == 1).drop("_probe")


def history_measures(sums: DataFrame, cohort: DataFrame, key: str, specs: list[Spec]) -> DataFrame:
    """Raw measure sums for each cohort row (``payment_request_id``, ``key``, ``D``).

    ``sums`` is one side of :func:`daily_sums`. ``cohort`` must hold ``payment_request_id``, ``key`` and
    ``created_at``; its creation days must lie among the days of the sums.  Rows with a null key get no
    measures (null); the callers turn those into their null-or-zero defaults.
    """
    names = measure_names(specs)
    events = sums.select(F.col("entity").alias(key), "day", *names)
    req = cohort.select("payment_request_id", key, E.to_day("created_at").alias("day"))
    probes = req.where(F.col(key).isNotNull()).select(key, "day").distinct()
    values = running_at(events, probes, key, names)
    return req.join(values, [key, "day"], "left")


def finish_exposure(m: DataFrame, key: str, policy: Policy, limit_rules) -> DataFrame:
    """Exposure, aging and delinquency columns with their null-or-zero rules, and the limit."""
    cols = [
        "payment_request_id",
        key,
        F.when(F.col("x_n") > 0, E.cents_to_units("x_req")).alias("total_requested"),
        F.when(F.col("x_appr_n") > 0, E.cents_to_units("x_appr")).alias("total_approved"),
        F.when(F.col("x_open_n") > 0, E.cents_to_units("x_open")).alias("total_outstanding"),
    ]
    for n in policy.aging_days:
        cols.append(F.when(F.col(f"x_dpc{n}_n") > 0, E.cents_to_units(f"x_dpc{n}")).alias(f"dpc{n}"))
    for n in policy.aging_days:
        has = (F.col(f"x_dpc{n}_n") > 0) & (F.col("x_open_n") > 0)
        cols.append(F.when(has, E.ratio(f"x_dpc{n}", "x_open")).alias(f"dpc{n}_rate"))
    for n in policy.delinquency_days:
        cols.append(F.coalesce(F.col(f"x_dpd{n}_n"), F.lit(0)).cast("bigint").alias(f"dpd{n}_count"))
    for n in policy.delinquency_days:
        cols.append(F.when(F.col("x_open_n") > 0, E.ratio(f"x_dpd{n}", "x_open")).alias(f"dpd{n}_plus_rate"))
    out = m.select(*cols)
    return out.withColumn("limit_with_history", Policy.limit(limit_rules, policy.limit_amount))


def finish_track(m: DataFrame, key: str, prefix: str = "t") -> DataFrame:
    """Track-record columns: totals, approved count and the late share of approved."""
    return m.select(
        "payment_request_id",
        key,
        F.when(F.col(f"{prefix}_n") > 0, E.cents_to_units(f"{prefix}_req")).alias("total_requested"),
        F.when(F.col(f"{prefix}_appr_n") > 0, E.cents_to_units(f"{prefix}_appr")).alias("total_approved"),
        F.coalesce(F.col(f"{prefix}_appr_n"), F.lit(0)).cast("bigint").alias("total_approved_count"),
        F.when(F.col(f"{prefix}_appr_n") > 0, E.ratio(f"{prefix}_late", f"{prefix}_appr")).alias("dpd30_plus_rate"),
    )


def daily_panel(versions: DataFrame, key: str, policy: Policy, start: dt.date, end: dt.date) -> DataFrame:
    """For every entity and day in ``[start, end]``: open count, open balance and its part over 90 days.

    The running sums change only on event days; each change row is expanded
    to the days until the next change, so the work is proportional to the
    panel itself.  Only entity-days with an open invoice are returned.
    """
    spec = exposure_spec(policy.replace(aging_days=(90,), delinquency_days=()), 0)
    names = measure_names([spec])
    side = next(s for s, k in SIDES.items() if k == key)
    events = daily_sums(visible_versions(versions, end, (side,)), [spec], start, end).withColumnRenamed("entity", key)
    w = Window.partitionBy(key).orderBy("day")
    run = events.select(
        key,
        "day",
        F.lead("day").over(w).alias("_next"),
        *[F.sum(k).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(k) for k in names],
    ).where(F.col("x_open_n") > 0)
    last = F.coalesce(F.date_sub(F.col("_next"), 1), E.date_literal(end))
    days = run.withColumn("day", F.explode(F.sequence(F.col("day"), last)))
    return days.select(
        key,
        "day",
        F.col("x_open_n").cast("bigint").alias("open_count"),
        E.cents_to_units("x_open").alias("total_outstanding"),
        E.cents_to_units("x_dpc90").alias("dpc90"),
    )
