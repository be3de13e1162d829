"""Whole jobs: read inputs, compute, store the results and return them.

Stored tables go under ``store`` when given, otherwise to a folder derived
from the input location under the session's work folder (the cluster's
checkpoint folder), so reruns on the same inputs find their earlier output.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.columns import PRICE_DECIMAL, VALUE_DECIMAL
from stockwise.functions.stats import min_max_over
from stockwise.operators import allocate as al
from stockwise.operators import evaluate as ev
from stockwise.operators import forecast as fc
from stockwise.operators import kpis as kp
from stockwise.operators import parameters as pm
from stockwise.operators import pareto as pa
from stockwise.operators import profile as pr
from stockwise.operators import review as rv
from stockwise.operators import solutions as sol
from stockwise.operators import validate as va
from stockwise.session import materialise, store_root
from stockwise.settings import DEFAULT_SETTINGS, PLAN_HORIZON, Horizon, PlanSettings
from stockwise.sources import store as st
from stockwise.sources.tables import PLANNING_TABLES, SCHEMAS, read_csv, read_table, scan_inputs

RUN = ("scenario", "iteration")
RESULT_COLUMNS = ("scenario", "iteration", "s_total", "backlog_total", "service", "revenue",
                  "distance", "pareto_class", "optimal")
RESULT_SCHEMA = ("scenario string, iteration int, s_total decimal(38,9), backlog_total decimal(38,9), "
                 "service decimal(38,9), revenue decimal(38,9), distance double, pareto_class int, optimal int")


# ------------------------------------------------------------------ forecasts

def score_forecasts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score one-month-ahead forecasts per series and save the metrics table.

    Reads the forecast history with its declared schema, pairs realised
    demand with the forecast issued one month before, scores each
    (country, customer, product) series and writes the metrics to ``out``,
    replacing any earlier table.  Returns the stored table.
    """
    history = read_table(spark, root, "forecast_history")
    series = fc.forecast_vs_realised(fc.forecast_offsets(history), level=3, ahead=1)
    metrics = fc.forecast_accuracy(series, level=3)
    path = out or store_root(spark, "forecast_accuracy", root)
    st.write_accuracy(metrics, path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- parameters

def build_parameters(inputs: dict[str, DataFrame], horizon: Horizon) -> dict[str, DataFrame]:
    """The keyed parameter tables of one horizon."""
    v = inputs["product_variants"]
    return {
        "stock_position": pm.stock_position(v, inputs["inventory"], inputs["safety_stock"]),
        "forecast_grid": pm.forecast_grid(v, inputs["forecast"], horizon),
        "site_capacity": pm.site_capacity(v, inputs["line_capacity"], horizon),
        "supply_lanes": pm.supply_lanes(v),
        "lane_lead_times": pm.lane_lead_times(inputs["lead_times"]),
        "order_grid": pm.order_grid(v, inputs["open_orders"], horizon),
        "unit_prices": pm.unit_prices(v, inputs["prices"]),
        "index_sets": pm.index_sets(v),
    }


def missing_lookups(inputs: dict[str, DataFrame]) -> DataFrame:
    """Variants without a safety-stock row (stock variants) or without any price row."""
    v = inputs["product_variants"]
    key = ["customer_id", "product_id"]
    no_safety = (pm.stock_variants(v).join(inputs["safety_stock"], key, "left_anti")
                 .withColumn("missing", F.lit("safety_stock")))
    no_price = (v.select(*key).distinct().join(inputs["prices"], key, "left_anti")
                .withColumn("missing", F.lit("price")))
    return no_safety.unionByName(no_price)


def prepare_parameters(spark: SparkSession, root: str, horizon: Horizon = PLAN_HORIZON,
                       out: str | None = None) -> DataFrame:
    """Turn the raw planning tables into stored parameter tables for one horizon.

    Every input is read with its declared schema.  The job fails, before
    writing anything, when a stock variant has no safety-stock row or a
    variant has no price row.  Each table is stored with the horizon start
    and length, so another horizon never reuses it; a rerun for the same
    horizon replaces it.  Returns (table_name, rows) of the stored tables.
    """
    paths = store_parameters(spark, scan_inputs(spark, root, PLANNING_TABLES), _planning_state(spark, root),
                             out or store_root(spark, "parameters", root), horizon)
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name, p in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def _planning_state(spark: SparkSession, root: str) -> dict[str, str]:
    return st.input_state(spark, {t: f"{root.rstrip('/')}/{t}.parquet" for t in PLANNING_TABLES})


def store_parameters(spark: SparkSession, inputs: dict[str, DataFrame], state: dict[str, str], base: str,
                     horizon: Horizon = PLAN_HORIZON, only: set[str] | None = None) -> dict[str, str]:
    """Store the parameter tables (all, or ``only`` some) and then the ``state`` of the inputs behind them."""
    _require_lookups(inputs)
    tables = {t: df for t, df in build_parameters(inputs, horizon).items() if only is None or t in only}
    paths = st.save_parameters(tables, base, horizon.start, horizon.weeks)
    (spark.createDataFrame(list(state.items()), "table_name string, state string").coalesce(1)
     .write.mode("overwrite").parquet(_parameter_path(base, horizon, "inputs")))
    return paths


def _require_lookups(inputs: dict[str, DataFrame]) -> None:
    gaps = missing_lookups(inputs).limit(5).collect()
    if gaps:
        listed = ", ".join(f"{r['customer_id']}/{r['product_id']} ({r['missing']})" for r in gaps)
        raise ValueError(f"variants without a required lookup row: {listed}")


def _parameter_path(base: str, horizon: Horizon, table: str) -> str:
    return f"{base.rstrip('/')}/start={horizon.start}/weeks={horizon.weeks}/{table}"


def _stored_state(spark: SparkSession, base: str, horizon: Horizon) -> dict[str, str] | None:
    """The state of the inputs from which all parameter tables of a horizon were stored, None if they were not."""
    path = _parameter_path(base, horizon, "inputs")
    if not st.path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return dict(tuple(r) for r in spark.read.parquet(path).select("table_name", "state").collect())


#: Measures of each stored parameter table; its other columns are keys.
MEASURES = {
    "stock_position": ("opening_stock", "safety_stock"),
    "forecast_grid": ("forecast",),
    "site_capacity": ("capacity", "changeover", "min_batch", "line_speed", "setup_loss"),
    "lane_lead_times": ("lead_days", "lead_weeks"),
    "order_grid": ("demand",),
    "unit_prices": ("price",),
}


KEYS = {"site": "string", "customer_id": "string", "affiliate_type": "int", "product_id": "string", "period": "int"}


def _measured(tables: dict[str, DataFrame]) -> DataFrame:
    """Parameter tables as one, a row per key and measure."""
    frames = []
    for table, measures in MEASURES.items():
        df = tables[table]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        frames.append(df.select(
            F.lit(table).alias("table_name"),
            *[(F.col(k) if k in df.columns else F.lit(None)).cast(kind).alias(k) for k, kind in KEYS.items()],
            F.inline(values)))
    return reduce(DataFrame.unionByName, frames)


def load_parameters(spark: SparkSession, root: str, horizon: Horizon = PLAN_HORIZON,
                    out: str | None = None) -> DataFrame:
    """Stored parameter tables of one horizon, one row per key and measure.

    Reads what ``prepare_parameters`` stored; only a horizon without stored
    tables is prepared first.  Tables of other horizons are never read.  If the
    inputs were delivered anew since, a warning says so; ``refresh_parameters``
    brings the tables up to date.
    """
    base = out or store_root(spark, "parameters", root)
    state = _stored_state(spark, base, horizon)
    if state is None:
        prepare_parameters(spark, root, horizon, base)
    elif state != _planning_state(spark, root):
        warnings.warn(f"the inputs in {root} changed since these parameters were stored", stacklevel=2)
    return _measured({t: spark.read.parquet(_parameter_path(base, horizon, t)) for t in MEASURES})


def refresh_parameters(spark: SparkSession, root: str, horizon: Horizon = PLAN_HORIZON,
                       out: str | None = None) -> DataFrame:
    """Bring stored parameters up to date with newly delivered inputs and list every value that changed.

    Returns a row per key and measure with its ``old_value`` and ``new_value``,
    NULL where a side has no such row.  Inputs whose files are the same as when
    the tables were stored are not read at all.  Only tables that changed are
    replaced, after the comparison; where a required lookup is missing, the job
    fails and the store stays as it was.  Stored scenarios are not touched.
    """
    base = out or store_root(spark, "parameters", root)
    before, state = _stored_state(spark, base, horizon), _planning_state(spark, root)
    schema = ", ".join(f"{c} {kind}" for c, kind in ({"table_name": "string"} | KEYS | {
        "measure": "string", "old_value": "double", "new_value": "double"}).items())
    if before == state:
        return spark.createDataFrame([], schema)
    inputs = scan_inputs(spark, root, PLANNING_TABLES)
    _require_lookups(inputs)
    sides = [_measured(build_parameters(inputs, horizon)).withColumn("new", F.lit(True))]
    if before is not None:
        sides.append(_measured({t: spark.read.parquet(_parameter_path(base, horizon, t)) for t in MEASURES})
                     .withColumn("new", F.lit(False)))
    # Keys are unique on each side, so grouping both together pairs them, null keys included.
    changes = materialise(reduce(DataFrame.unionByName, sides).groupBy("table_name", *KEYS, "measure").agg(
        F.max(F.when(~F.col("new"), F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("new"), F.col("value"))).alias("new_value"))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
    only = None
    if before is not None:
        only = {r[0] for r in changes.select("table_name").distinct().collect()}
        if before.get("product_variants") != state["product_variants"]:
            only |= {"supply_lanes", "index_sets"} | set(MEASURES)  # rows may come or go without a value
    store_parameters(spark, inputs, state, base, horizon, only)
    return changes


def import_csv_inputs(spark: SparkSession, deliveries: dict[str, str], out: str) -> dict[str, DataFrame]:
    """Turn tables delivered as CSV files into the typed tables that the other jobs read.

    ``deliveries`` gives the files or folder of each table, which is written to
    ``<out>/<table>.parquet``; ``out`` then serves as input folder.  A table
    that is there already is an error, as is a missing column.  Nothing is
    written before all headers are checked.  Returns the imported tables.
    """
    tables = {name: read_csv(spark, path, SCHEMAS[name]) for name, path in deliveries.items()}
    for name, df in tables.items():
        df.write.parquet(f"{out.rstrip('/')}/{name}.parquet")
    return scan_inputs(spark, out, tuple(tables))


def audit_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside the input rows that a planning run would fail on, ignore or overrule, with the reason.

    Writes the rows to a quarantine table, ``out``, replacing any earlier one;
    the inputs stay unchanged.  Returns their number per table, reason and key.
    """
    path = out or store_root(spark, "quarantine", root)
    rv.unusable_rows(scan_inputs(spark, root, PLANNING_TABLES)).write.mode("overwrite").parquet(path)
    return (spark.read.parquet(path).groupBy("table_name", "reason", *rv.KEYS)
            .agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------------ stored plans

def import_solutions(spark: SparkSession, root: str, store: str | None = None,
                     horizon: Horizon = PLAN_HORIZON) -> DataFrame:
    """Parse raw solver values, rank each scenario's iterations and store the scenario tables.

    Per scenario it stores ``variables`` (the wide plan table with stock,
    forecast and orders beside each cell), ``by_variant`` and ``by_site`` (its
    totals, from which plans are compared), ``capacity`` (site capacity per
    week) and ``results`` (Pareto class, distance and chosen plan per
    iteration, with its mean fill rate and number of setups), results last.  A
    completely stored scenario is left untouched; an incomplete one is written
    again.  The violation counts of the plan checks are stored beside them as
    ``validation``.  Returns the stored results of the scenarios in the input.
    """
    base = store or store_root(spark, "scenarios", root)
    stored = _imported(spark, base, _import_pending(spark, root, base, horizon), "results")
    return spark.createDataFrame([], RESULT_SCHEMA) if stored is None else stored.select(*RESULT_COLUMNS)


def _import_pending(spark: SparkSession, root: str, base: str, horizon: Horizon = PLAN_HORIZON) -> list[str]:
    """Store the scenarios of the solver output that ``base`` lacks; the names of all of them."""
    inputs = scan_inputs(spark, root, ("solver_values", *PLANNING_TABLES))
    found = [r[0] for r in inputs["solver_values"].select("scenario").distinct().collect()]
    pending = set(found) - set(st.stored_scenarios(spark, base))
    if pending:
        inputs["solver_values"] = inputs["solver_values"].where(F.col("scenario").isin(*pending))
        st.write_scenarios(spark, _imported_tables(inputs, horizon), base)
    return found


def _imported(spark: SparkSession, base: str, names: list[str], table: str) -> DataFrame | None:
    """One stored table of the given scenarios, None if nothing is stored."""
    stored = st.read_scenarios(spark, base, table)
    return None if stored is None else stored.where(F.col("scenario").isin(*names))


def _imported_tables(inputs: dict[str, DataFrame], horizon: Horizon) -> dict[str, DataFrame]:
    """The tables to store for the scenarios in ``inputs['solver_values']``."""
    long = sol.ingest_solutions(inputs["solver_values"])
    params = build_parameters(inputs, horizon)
    # The wide table feeds the stored variables and six checks: materialise it once.
    wide = materialise(sol.solution_wide(long))
    variables = sol.scenario_enrich(wide, params["stock_position"], params["forecast_grid"], params["order_grid"], horizon,
                                    keep=[c for c in wide.columns if c not in (*RUN, *sol.CELL, "qty")])
    scenarios = inputs["solver_values"].select("scenario").distinct()
    # Site capacity once per scenario: the scenario names are a handful of values.
    names = scenarios.agg(F.sort_array(F.collect_set("scenario"))).scalar()
    capacity = (params["site_capacity"].select(F.explode(names).alias("scenario"), "site", "period",
                                               "capacity"))
    by_variant = materialise(sol.output_by_variant(wide, params["order_grid"]))
    fill = kp.mean_fill(by_variant.drop("demand"), params["order_grid"])
    setups = sol.select_variable(long, "y").groupBy(*RUN).agg(F.sum("value").alias("setups"))
    results = (pa.rank_iterations(sol.run_totals(long, inputs["prices"]))
               .join(fill, list(RUN), "left").join(setups, list(RUN), "left"))
    checks = {
        "setup": va.check_setup(wide),
        "safety_stock": va.check_safety_stock(wide, params["stock_position"]),
        "stock_backlog": va.check_stock_backlog(wide),
        "capacity": va.check_capacity(wide, params["site_capacity"]),
        "demand": va.check_demand(wide, params["order_grid"]),
        "plan_rules": va.check_plan_rules(wide, params["order_grid"], params["site_capacity"],
                                          params["forecast_grid"], horizon),
    }
    return {"variables": variables, "by_variant": by_variant, "by_site": sol.output_by_site(wide),
            "capacity": capacity, "validation": va.validation_summary(scenarios, checks),
            "results": results}


def read_scenarios(spark: SparkSession, root: str, pattern: str = "*",
                   stores: list[str] | None = None) -> DataFrame:
    """Stored results of the scenarios whose names match ``pattern`` (all by default).

    Reads the given store roots, or the store of ``root``'s imported
    solutions (importing them first if needed).  Only completely stored
    scenarios count; the result is empty when none match.
    """
    if stores is None:
        import_solutions(spark, root)
        stores = [store_root(spark, "scenarios", root)]
    cols = ("scenario", "iteration", "service", "revenue", "pareto_class", "optimal")
    stored = st.read_scenarios(spark, stores, "results", pattern)
    if stored is None:
        schema = ("scenario string, iteration int, service double, revenue double, "
                  "pareto_class int, optimal int")
        return spark.createDataFrame([], schema)
    return stored.select(*cols)


def compare_scenarios(spark: SparkSession, root: str, stores: list[str] | None = None) -> DataFrame:
    """Score each stored scenario's first, last and chosen plans on four normalised measures.

    Loads every completely stored scenario (importing ``root``'s solver
    output first when no store is given), then scales service, revenue, mean
    lane fill rate and setups (fewer is better) to 0..1 across all scenarios.
    """
    if stores is None:
        base = store_root(spark, "scenarios", root)
        results = _imported(spark, base, _import_pending(spark, root, base), "results")
    else:
        results = st.read_scenarios(spark, stores, "results")
    if results is None:
        schema = ("scenario string, role string, iteration int, service_score double, "
                  "revenue_score double, fill_score double, setup_score double")
        return spark.createDataFrame([], schema)
    fill = min_max_over(results.select(*RUN, "mean_fill"), "mean_fill")
    setups = results.select(*RUN, F.col("setups").alias("value"))
    return kp.scenario_profile(pa.representative_iterations(results), kp.normalised_service(results),
                               kp.normalised_revenue(results), fill, kp.normalised_setup_cost(setups))


def sensitivity_analysis(spark: SparkSession, root: str, stores: list[str] | None = None) -> DataFrame:
    """How well each customer's orders are filled along every stored scenario's trade-off curve.

    Reads the stored totals of each plan, never the solver output or plan
    cells, and only of completely stored scenarios.  Without ``stores`` these
    are the scenarios of ``root``'s solver output, stored first if need be.
    """
    if stores is None:
        base = store_root(spark, "scenarios", root)
        names = _import_pending(spark, root, base)
        by_variant, results = (_imported(spark, base, names, t) for t in ("by_variant", "results"))
    else:
        by_variant, results = (st.read_scenarios(spark, stores, t) for t in ("by_variant", "results"))
    if results is None:
        return spark.createDataFrame([], "scenario string, customer_id string, n bigint, q1 double, median double, q3 double, "
                                         "iqr double, whisker_low double, whisker_high double, outliers bigint, chosen_median double")
    return kp.fill_by_customer(by_variant, results)


# -------------------------------------------------------------- planning run

def _exact_total(ratio: str) -> Column:
    """Exact decimal total of a ratio; most are 0 or 1 and are counted, since decimals are slow to make."""
    part = F.when(~F.col(ratio).isin(0.0, 1.0), F.col(ratio).cast(VALUE_DECIMAL))
    return (F.coalesce(F.sum(part), F.lit(0)) + F.count_if(F.col(ratio) == 1)).cast("decimal(33,9)")


def score_plans(plan: DataFrame, params: dict[str, DataFrame], horizon: Horizon,
                settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Exact totals of each plan: s_total, backlog_total, service, revenue, unmet and objective per run as decimals."""
    arrivals = ev.plan_arrivals(plan, params["lane_lead_times"], horizon)
    projection = ev.inventory_projection(plan, params["stock_position"], params["forecast_grid"],
                                         arrivals, params["supply_lanes"], horizon)
    unmet = ev.unmet_orders(plan, params["order_grid"], params["supply_lanes"])
    service = projection.groupBy(*RUN).agg(_exact_total("stock_service").alias("s_total"),
                                           _exact_total("backlog_ratio").alias("backlog_total"))
    revenue = (plan.join(params["unit_prices"], ["customer_id", "affiliate_type", "product_id"], "left")
               .groupBy(*RUN).agg(F.sum(F.col("qty").cast("decimal(20,0)")
                                        * F.col("price").cast(PRICE_DECIMAL)).alias("revenue")))
    lost = unmet.groupBy(*RUN).agg(F.sum("unmet").alias("unmet"))
    zero = F.lit(0).cast(VALUE_DECIMAL)
    totals = (plan.select(*RUN).distinct().join(service, list(RUN), "left")
              .join(revenue, list(RUN), "left").join(lost, list(RUN), "left")
              .select(*RUN, F.coalesce("s_total", zero).alias("s_total"),
                      F.coalesce("backlog_total", zero).alias("backlog_total"),
                      F.coalesce("revenue", F.lit(0).cast(PRICE_DECIMAL)).alias("revenue"),
                      F.coalesce("unmet", F.lit(0)).cast("bigint").alias("unmet")))
    penalty = F.lit(str(settings.penalty)).cast("decimal(10,4)")
    return (totals.withColumn("service", F.col("s_total") - F.col("backlog_total"))
            .withColumn("objective", F.col("revenue") - penalty * F.col("unmet").cast("decimal(20,0)")))


def plan_scenario(spark: SparkSession, root: str, scenario: str = "base", capacity_factor: float = 1.0,
                  store: str | None = None, horizon: Horizon = PLAN_HORIZON,
                  settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Plan one scenario end to end and store it; see ``plan_scenarios``."""
    return plan_scenarios(spark, root, {scenario: capacity_factor * 100}, store, horizon, settings)


def plan_scenarios(spark: SparkSession, root: str, levels: dict[str, float], store: str | None = None,
                   horizon: Horizon = PLAN_HORIZON, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Plan scenarios that differ in capacity, all in one pass, and store each.

    ``levels`` gives each scenario's capacity in percent.  Builds the parameter
    tables, generates one candidate plan per scenario and service share, scores
    every candidate, sweeps service thresholds down from the best service plan
    (iteration 1), picks the best penalised revenue per threshold and ranks the
    chosen plans on the service/revenue front.  Stores variables, their totals,
    capacity and results.  A scenario that is stored already is returned as it
    is; one stored for another capacity is an error.  Returns the stored
    results: a row for each chosen plan with its ``candidate`` share (in
    tenths) and the iterations it wins, ``iteration`` to ``last_iteration``.
    """
    base = store or store_root(spark, "planned", root)
    stored = set(st.stored_scenarios(spark, base)) & set(levels)
    if stored:
        for name, level in (st.read_scenarios(spark, base, "results").where(F.col("scenario").isin(*stored))
                            .select("scenario", "level").distinct().collect()):
            if level != levels[name]:
                raise ValueError(f"scenario {name!r} is stored for capacity factor {level / 100}; "
                                 "plan another factor under another name")
    pending = {name: level for name, level in levels.items() if name not in stored}
    if pending:
        inputs = scan_inputs(spark, root, PLANNING_TABLES)
        st.write_scenarios(spark, _planned_tables(inputs, pending, horizon, settings), base)
    results = st.read_scenarios(spark, base, "results").where(F.col("scenario").isin(*levels))
    return results.select(*RESULT_COLUMNS, "objective", "candidate", "last_iteration")


def _candidates(variants: DataFrame, params: dict[str, DataFrame], levels: dict[str, float],
                horizon: Horizon, settings: PlanSettings) -> DataFrame:
    """Candidate plans of every scenario: scenario, iteration (the candidate), cell and quantity.

    Each scenario is planned as a network of its own, whose sites and customers
    carry its number, so one pass of the allocation serves all of them.
    """
    names, percent = (F.array(*[F.lit(v) for v in values]) for values in (levels, levels.values()))

    def spread(df: DataFrame) -> DataFrame:
        df = df.withColumn("_network", F.explode(F.sequence(F.lit(0), F.lit(len(levels) - 1))))
        if "capacity" in df.columns:
            df = df.withColumn("capacity", F.col("capacity") * F.get(percent, F.col("_network")) / 100)
        return df.withColumns({c: F.concat(F.lpad(F.col("_network").cast("string"), 5, "0"), F.col(c))
                               for c in ("site", "customer_id") if c in df.columns}).drop("_network")

    ogrid, capacity, stock, forecast, lanes, leads, prices = (spread(params[t]) for t in (
        "order_grid", "site_capacity", "stock_position", "forecast_grid", "supply_lanes", "lane_lead_times", "unit_prices"))
    shares = al.service_shares()
    committed = al.committed_allocation(ogrid, capacity)
    service = al.allocate_service_first(al.net_requirements(stock, forecast, lanes, leads, horizon), committed, shares)
    best = al.site_best_variant(spread(variants), prices)
    orders, surplus = al.allocate_revenue_first(ogrid, prices, best, committed, service, shares, settings.penalty)
    plans = al.candidate_plans(ogrid, committed, service, orders, surplus, shares)
    return (plans.withColumn("scenario", F.get(names, F.substring("site", 1, 5).cast("int")))
            .withColumns({c: F.substr(F.col(c), F.lit(6)) for c in ("site", "customer_id")})
            .withColumnRenamed("candidate", "iteration"))


def _planned_tables(inputs: dict[str, DataFrame], levels: dict[str, float], horizon: Horizon,
                    settings: PlanSettings) -> dict[str, DataFrame]:
    """The tables to store for newly planned scenarios."""
    params = build_parameters(inputs, horizon)
    # Planning, scoring and storing read these grids several times each.
    params |= {t: materialise(params[t]) for t in ("order_grid", "forecast_grid", "stock_position")}
    plan = materialise(_candidates(inputs["product_variants"], params, levels, horizon, settings))
    totals = materialise(score_plans(plan, params, horizon, settings).withColumnRenamed("iteration", "candidate"))
    won = materialise(pa.sweep_winners(totals, settings.step, settings.floor, settings.threshold_slack))
    ranked = pa.rank_iterations(totals.join(won, ["scenario", "candidate"])
                                .select(*RUN, "s_total", "backlog_total", "service", "revenue"))
    # The plans that the sweep chose, under the first iteration each wins: a few rows, which go to the cells, since
    # cells dealt out by plan would fill one task for each plan.
    cells = plan.withColumnRenamed("iteration", "candidate").join(F.broadcast(won.drop("last_iteration")), ["scenario", "candidate"])
    by_variant = materialise(sol.output_by_variant(cells, params["order_grid"]))
    # Variants with orders that a plan leaves out entirely count with a fill rate of 0.
    ordered = (params["order_grid"].groupBy(*sol.VARIANT).agg(F.sum("demand").alias("demand"))
               .agg(F.count_if(F.col("demand") > 0)).scalar())
    fill = by_variant.groupBy(*RUN).agg(F.sum(F.when(F.col("demand") > 0, F.col("qty") / F.col("demand"))).alias("fill"))
    setups = cells.groupBy(*RUN).agg(F.count_if(F.col("qty") > 0).cast("double").alias("setups"))
    names = F.map_from_arrays(*[F.array(*[F.lit(v) for v in values]) for values in (levels, map(float, levels.values()))])
    results = (ranked.join(won, list(RUN))
               .join(totals.select("scenario", "candidate", F.col("objective").cast("double").alias("objective")),
                     ["scenario", "candidate"])
               .join(fill, list(RUN), "left").join(setups, list(RUN), "left")
               .withColumn("mean_fill", F.coalesce("fill", F.lit(0.0)) / ordered)
               .withColumn("level", F.element_at(names, F.col("scenario"))).drop("fill"))

    type1 = F.col("affiliate_type") == 1
    # Weeks stay in one row per variant until all that belongs beside them is there; what is the same in every plan
    # is put together once.
    beside = (params["order_grid"].join(ev.idle_stock(params["stock_position"], params["forecast_grid"], horizon),
                                        ["customer_id", "product_id", "period"], "left")
              .groupBy(*sol.VARIANT).agg(
                  F.max("opening_stock").alias("opening_stock"), F.max("safety_stock").alias("safety_stock"),
                  F.sum("demand").alias("ordered"),
                  F.sort_array(F.collect_list(F.struct("period", "idle", "forecast", "demand"))).alias("beside")))
    arrived = ev.arrived_by_week(ev.plan_arrivals(cells, params["lane_lead_times"], horizon), horizon)
    found = (cells.groupBy(*RUN, "candidate", *sol.VARIANT)
             .agg(F.sum("qty").alias("made"), F.collect_list(F.struct("period", "qty")).alias("cells"))
             .join(arrived, [*RUN, "customer_id", "product_id"], "left")
             .join(beside, list(sol.VARIANT), "left")
             .withColumn("unmet", F.greatest(F.col("ordered") - F.col("made"), F.lit(0)).cast("bigint"))
             .select("*", F.inline("cells"))
             .withColumn("beside", F.get("beside", F.col("period") - horizon.start))
             .select("*", "beside.idle", "beside.forecast", "beside.demand"))
    variables = (ev.stock_columns(found, horizon)
                 .select(*RUN, "candidate", *sol.CELL, F.col("qty").cast("double").alias("qty"),
                         (F.col("qty") > 0).cast("double").alias("setup"),
                         *[F.when(type1, F.col(c)).alias(c) for c in
                           ("on_hand", "backlog", "stock_service", "backlog_ratio", "below_safety")],
                         F.when(type1 & (F.col("period") == horizon.start), F.col("unmet")).alias("unmet"),
                         sol.opening_stock_column(horizon), "safety_stock", "forecast",
                         F.coalesce(F.col("demand"), F.lit(0)).cast("bigint").alias("demand")))
    capacity = params["site_capacity"].select(F.explode(names).alias("scenario", "level"), "site", "period", "capacity").select(
        "scenario", "site", "period", (F.col("capacity") * F.col("level") / 100).alias("capacity"))
    return {"variables": variables, "by_variant": by_variant, "by_site": sol.output_by_site(cells),
            "capacity": capacity, "results": results}


def capacity_sweep(spark: SparkSession, root: str, levels: tuple[int, ...] = (80, 90, 100, 110, 120),
                   store: str | None = None, horizon: Horizon = PLAN_HORIZON) -> DataFrame:
    """Plan the same horizon at several capacity levels (in percent) and compare the chosen plans.

    Levels not stored yet are planned in one pass, each stored as a scenario
    ``capacity-<level>``.  Per level: the chosen plan's service share in
    ``tenths``, the number of sweep ``iterations``, its totals, its mean weekly
    ``utilisation`` before the horizon's unscored last weeks (setups excluded)
    and the mean fill rate of variants with orders.
    """
    base = store or store_root(spark, "capacity_sweep", root)
    names = {f"capacity-{level}": float(level) for level in levels}
    plan_scenarios(spark, root, names, base, horizon)
    results, by_site, capacity = (_imported(spark, base, list(names), t) for t in ("results", "by_site", "capacity"))
    best = results.where(F.col("optimal") == 1)
    room = capacity.where(F.col("period") < horizon.scored_before).groupBy("scenario", "period").agg(F.sum("capacity").alias("room"))
    made = (by_site.join(best.select(*RUN), list(RUN), "left_semi").groupBy("scenario", "period").agg(F.sum("qty").alias("made")))
    used = (room.where(F.col("room") > 0).join(made, ["scenario", "period"], "left")
            .groupBy("scenario").agg(F.avg(F.coalesce("made", F.lit(0)) / F.col("room")).alias("utilisation")))
    length = results.groupBy("scenario").agg(F.max("last_iteration").alias("iterations"))
    return (best.join(length, "scenario").join(used, "scenario", "left")
            .select(F.col("level").cast("int").alias("level"), F.col("candidate").alias("tenths"), "iterations", "service",
                    "revenue", "objective", "utilisation", "mean_fill"))


# ------------------------------------------------------------------ profile

def profile_demand(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Counts of products, customers, lines and sites, yearly demand and mean lead time."""
    variants, lines, forecast, leads = (read_table(spark, root, n) for n in
                                        ("product_variants", "line_capacity", "forecast", "lead_times"))
    return pr.dataset_summary(variants, lines, forecast, leads, year)
