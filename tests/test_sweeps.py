"""Threshold sweeps, capacity levels and plan bounds against trying everything; the plans are made up."""

import math
import random
from decimal import Decimal
from itertools import product

import pytest

from stockwise.operators import bounds as bo
from stockwise.operators import pareto as pa
from stockwise.operators import solutions as sol
from stockwise.plans import jobs
from stockwise.settings import DEFAULT_SETTINGS, PLAN_HORIZON
from stockwise.sources.tables import PLANNING_TABLES, scan_inputs


def _sweep(plans, step, floor):
    """Winner of every iteration, threshold by threshold; plans are (candidate, service, objective)."""
    top = max(plans, key=lambda p: (p[1], p[2], -p[0]))
    won, n = {1: top[0]}, 2
    while top[1] - step * (n - 2) > math.ceil(floor * top[1]):
        able = [p for p in plans if p[1] >= top[1] - step * (n - 2)]
        won[n] = max(able, key=lambda p: (p[2], p[1], -p[0]))[0]
        n += 1
    return won


def test_sweep_winners_equal_trying_every_threshold(spark):
    rng = random.Random(3)
    plans = {f"s{i}": [(c, Decimal(rng.randrange(i % 3 * 120, 400)) / 4, Decimal(rng.randrange(40)))
                       for c in range(rng.randint(1, 11))] for i in range(40)}
    plans["negative"] = [(0, Decimal(-3), Decimal(1)), (1, Decimal(-5), Decimal(2))]
    rows = [(s, *p) for s, own in plans.items() for p in own]
    df = spark.createDataFrame(rows, "scenario string, candidate int, service decimal(38,9), objective decimal(38,6)")
    found = {s: {} for s in plans}
    for r in pa.sweep_winners(df).collect():
        for n in range(r.iteration, r.last_iteration + 1):
            assert n not in found[r.scenario]
            found[r.scenario][n] = r.candidate
    assert found == {s: _sweep(own, Decimal("0.5"), Decimal("0.85")) for s, own in plans.items()}


@pytest.mark.parametrize("seed", range(3))
def test_site_bound_is_the_best_of_all_plans(spark, seed):
    rng = random.Random(seed)
    weeks, lanes = {46: 2, 47: 3}, {c: (rng.choice((0.0, 0.5, 1.0, 2.5, 4.0)), rng.randint(0, 3)) for c in "ABC"}
    ogrid = [("S", c, 1, "P", w, d if w == 46 else 0) for c, (_, d) in lanes.items() for w in weeks] + [("S", "X", 0, "P", 46, 2)]
    committed = [("S", 46, 2.0, False), ("S", 47, 3.0, False), ("S", 48, -1.0, True)]
    prices = [(c, 1, "P", p) for c, (p, _) in lanes.items()] + [("X", 0, "P", 1.5)]
    found = bo.site_bounds(
        spark.createDataFrame(ogrid, "site string, customer_id string, affiliate_type int, product_id string, period int, demand bigint"),
        spark.createDataFrame(committed, "site string, period int, residual double, infeasible boolean"),
        spark.createDataFrame(prices, "customer_id string, affiliate_type int, product_id string, price double")).first()
    best = max(sum(q * p - 1.8 * max(d - q, 0) for q, (p, d) in zip(made, lanes.values()))
               for made in product(range(6), repeat=3) if sum(made) <= sum(weeks.values()))
    assert found.bound == pytest.approx(3.0 + best)


def test_levels_are_planned_alike_together_and_alone(spark, roots, tmp_path):
    root = roots["sf0.001"]
    together = {r.level: r for r in jobs.capacity_sweep(spark, root, (60, 100), str(tmp_path / "a")).collect()}
    alone = jobs.capacity_sweep(spark, root, (60,), str(tmp_path / "b")).collect()
    assert alone == [together[60]]
    planned = jobs.plan_scenario(spark, root, store=str(tmp_path / "c")).where("optimal = 1").first()
    full = together[100]
    assert (full.tenths, full.service, full.revenue, full.objective) == (
        planned.candidate, planned.service, planned.revenue, planned.objective)
    assert together[60].revenue < full.revenue and full.utilisation <= 1


def _steps(df, *marks):
    """Lines of the optimized plan that hold all marks."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [line for line in lines if all(m in line for m in marks)]


def test_solver_cells_are_joined_once(spark):
    rows = [("s", 1, f"{name}[{index}]", value) for name, index, value in (
        ("x", "A,C,1,P,46", 5.0), ("y", "A,C,1,P,46", 1.0), ("x", "A,C,1,P,47", 0.0), ("x", "A,C,0,P,46", 2.0),
        ("v", "C,P,46", 9.0), ("d", "A,C,P", 3.0), ("d", "B,C,P", 4.0), ("y", "A,C,1,P,45", 1.0))]
    wide = sol.solution_wide(sol.ingest_solutions(spark.createDataFrame(rows, "scenario string, iteration int, name string, value double")))
    assert sorted((r.affiliate_type, r.period, r.qty, r.setup, r.on_hand, r.unmet) for r in wide.collect()) == [
        (0, 46, 2.0, None, None, None), (1, 46, 5.0, 1.0, 9.0, 3.0), (1, 47, 0.0, None, None, None)]
    assert len(_steps(wide, "Join LeftOuter")) == 1


def test_stored_plan_cells_meet_one_table_per_run(spark, roots):
    inputs = scan_inputs(spark, roots["sf0.001"], PLANNING_TABLES)
    stored = jobs._planned_tables(inputs, {"made-up": 100.0}, PLAN_HORIZON, DEFAULT_SETTINGS)["variables"]
    assert len(_steps(stored, "Join LeftOuter", "iteration#")) == 1


def test_cells_are_not_dealt_out_by_plan(spark, roots):
    inputs = scan_inputs(spark, roots["sf0.001"], PLANNING_TABLES)
    stored = jobs._planned_tables(inputs, {"made-up": 100.0}, PLAN_HORIZON, DEFAULT_SETTINGS)["by_site"]
    joins = _steps(stored, "Join Inner", "candidate#")
    assert len(joins) == 1 and "strategy=broadcast" in joins[0]
