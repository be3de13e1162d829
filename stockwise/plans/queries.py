"""Queries over an input folder: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding one Parquet file per input table.  Planning
queries use the horizon of weeks 46 to 52; forecast queries pair realised
demand with the forecast issued one month ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import bounds as bo
from stockwise.operators import forecast as fc
from stockwise.operators import kpis as kp
from stockwise.operators import parameters as pm
from stockwise.operators import pareto as pa
from stockwise.operators import profile as pr
from stockwise.operators import solutions as sol
from stockwise.operators import validate as va
from stockwise.session import materialise
from stockwise.settings import DEFAULT_SETTINGS, PLAN_HORIZON
from stockwise.sources.tables import read_table


# ---------------------------------------------------------------- forecasts

def _offsets(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_offsets(read_table(spark, root, "forecast_history"))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_vs_realised(_offsets(spark, root), level=3, ahead=1)


def _series_metrics(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_accuracy(_series(spark, root), level=3)


def forecast_offsets(spark: SparkSession, root: str) -> DataFrame:
    """History rows two months before to three months after their version."""
    return _offsets(spark, root)


def realised_demand(spark: SparkSession, root: str) -> DataFrame:
    """Realised monthly demand per series from the actuals versions."""
    return fc.realised_demand(_offsets(spark, root))


def forecast_vs_realised(spark: SparkSession, root: str, level: int = 1, ahead: int = 1) -> DataFrame:
    """Realised demand beside the forecast made ``ahead`` months before, per country and customer."""
    history = read_table(spark, root, "forecast_history")
    offsets = fc.forecast_offsets(history, min(-2, ahead), max(3, ahead))
    return fc.forecast_vs_realised(offsets, level=level, ahead=ahead)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy metrics per country and customer (level 1)."""
    return fc.forecast_accuracy(fc.forecast_vs_realised(_offsets(spark, root), 1, 1), level=1)


def accuracy_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The six series with the worst one-month-ahead MAPE."""
    return fc.accuracy_extremes(_series_metrics(spark, root), k=6, worst=True)


def volume_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The six series with the largest realised demand, with their metrics."""
    series = _series(spark, root)
    return fc.volume_extremes(series, fc.forecast_accuracy(series, 3), k=6, largest=True)


def accuracy_vs_volume(spark: SparkSession, root: str) -> DataFrame:
    """Series metrics beside mean realised demand and mean forecast."""
    return fc.accuracy_vs_volume(_series(spark, root))


def selected_series(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-month values of the six worst series, labelled."""
    series = _series(spark, root)
    worst = fc.accuracy_extremes(fc.forecast_accuracy(series, 3), k=6, worst=True)
    return fc.selected_series(series, worst)


def demand_acf(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation of each series' realised demand, lags 0 to 12."""
    return fc.demand_acf(_series(spark, root), max_lag=12)


def demand_pacf(spark: SparkSession, root: str) -> DataFrame:
    """Partial autocorrelation of each series' realised demand, lags 0 to 12."""
    return fc.demand_pacf(_series(spark, root), max_lag=12)


def product_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of the planned products."""
    return fc.product_labels(read_table(spark, root, "product_variants"))


# --------------------------------------------------------------- parameters

def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Opening and safety stock of every stock-holding customer and product."""
    variants, inventory, safety = _read(spark, root, "product_variants", "inventory", "safety_stock")
    return pm.stock_position(variants, inventory, safety)


def forecast_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense weekly forecast of every stock variant over the plan horizon."""
    variants, forecast = _read(spark, root, "product_variants", "forecast")
    return pm.forecast_grid(variants, forecast, PLAN_HORIZON)


def site_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Weekly capacity and setup parameters per site over the plan horizon."""
    variants, lines = _read(spark, root, "product_variants", "line_capacity")
    return pm.site_capacity(variants, lines, PLAN_HORIZON)


def supply_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Stock-holding (site, customer, product) lanes."""
    return pm.supply_lanes(read_table(spark, root, "product_variants"))


def lane_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Lead time in days and weeks per site and customer."""
    return pm.lane_lead_times(read_table(spark, root, "lead_times"))


def order_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense open orders per variant and week over the plan horizon."""
    variants, orders = _read(spark, root, "product_variants", "open_orders")
    return pm.order_grid(variants, orders, PLAN_HORIZON)


def unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per unit of every (customer, type, product)."""
    variants, prices = _read(spark, root, "product_variants", "prices")
    return pm.unit_prices(variants, prices)


def lines_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Line ids per site in input order."""
    return pm.lines_by_site(read_table(spark, root, "line_capacity"))


def pack_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct packaging lines."""
    return pm.pack_lines(read_table(spark, root, "line_capacity"))


def index_sets(spark: SparkSession, root: str) -> DataFrame:
    """Index sets of the planning model."""
    return pm.index_sets(read_table(spark, root, "product_variants"))


# ------------------------------------------------------------ stored plans

def _long(spark: SparkSession, root: str) -> DataFrame:
    return sol.ingest_solutions(read_table(spark, root, "solver_values"))


def _plan(spark: SparkSession, root: str) -> DataFrame:
    return sol.plan_cells(_long(spark, root), PLAN_HORIZON)


def _ogrid(spark: SparkSession, root: str) -> DataFrame:
    return order_grid(spark, root)


def _capacity(spark: SparkSession, root: str) -> DataFrame:
    return site_capacity(spark, root)


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return sol.run_totals(_long(spark, root), read_table(spark, root, "prices"))


def _ranked(spark: SparkSession, root: str) -> DataFrame:
    return pa.rank_iterations(_totals(spark, root))


def _reps(spark: SparkSession, root: str) -> DataFrame:
    return pa.representative_iterations(_ranked(spark, root))


def _cells(spark: SparkSession, root: str) -> DataFrame:
    """x values per run and cell, unrounded."""
    x = sol.select_variable(_long(spark, root), "x")
    return x.withColumnRenamed("value", "qty")


def _by_variant(spark: SparkSession, root: str) -> DataFrame:
    return sol.output_by_variant(_cells(spark, root), _ogrid(spark, root))


def _by_site(spark: SparkSession, root: str) -> DataFrame:
    return sol.output_by_site(_cells(spark, root))


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return sol.solution_wide(_long(spark, root))


def ingest_solutions(spark: SparkSession, root: str) -> DataFrame:
    """Raw solver values as (variable, index list, value)."""
    return _long(spark, root)


def select_variable(spark: SparkSession, root: str) -> DataFrame:
    """The production variable x with named, typed indices."""
    return sol.select_variable(_long(spark, root), "x")


def solution_wide(spark: SparkSession, root: str) -> DataFrame:
    """The wide plan table of every stored run."""
    return _wide(spark, root)


def solution_totals(spark: SparkSession, root: str) -> DataFrame:
    """Service and revenue totals of every stored run."""
    return sol.solution_totals(_long(spark, root), read_table(spark, root, "prices"))


def scenario_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Plan cells with stock, forecast and orders, ready to store."""
    variants, inventory, safety, forecast, orders = _read(
        spark, root, "product_variants", "inventory", "safety_stock", "forecast", "open_orders")
    stock = pm.stock_position(variants, inventory, safety)
    fgrid = pm.forecast_grid(variants, forecast, PLAN_HORIZON)
    ogrid = pm.order_grid(variants, orders, PLAN_HORIZON)
    return sol.scenario_enrich(_wide(spark, root), stock, fgrid, ogrid, PLAN_HORIZON)


def pareto_flag(spark: SparkSession, root: str) -> DataFrame:
    """Dominated or front, per stored run."""
    return pa.pareto_flag(_totals(spark, root))


def rank_iterations(spark: SparkSession, root: str) -> DataFrame:
    """Pareto class, distance and chosen run per scenario."""
    return _ranked(spark, root)


def representative_iterations(spark: SparkSession, root: str) -> DataFrame:
    """First, last and chosen undominated runs after the first, per scenario."""
    return _reps(spark, root)


def epsilon_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Service thresholds of the sweep per scenario."""
    t = pa.epsilon_thresholds(_totals(spark, root))
    return t.select("scenario", "iteration", F.col("threshold_exact").cast("double").alias("threshold"))


def epsilon_select(spark: SparkSession, root: str) -> DataFrame:
    """Best stored run (penalised revenue) meeting each service threshold."""
    long = _long(spark, root)
    totals = sol.run_totals(long, read_table(spark, root, "prices"))
    penalty = F.lit(str(DEFAULT_SETTINGS.penalty)).cast("decimal(10,4)")
    candidates = (totals.join(sol.unmet_totals(long), ["scenario", "iteration"])
                  .withColumn("objective", F.col("revenue") - penalty * F.col("unmet")))
    return pa.epsilon_select(pa.epsilon_thresholds(totals), candidates)


# -------------------------------------------------------------- evaluation


# -------------------------------------------------------------- validation

def _stock(spark: SparkSession, root: str) -> DataFrame:
    return stock_position(spark, root)


def check_setup(spark: SparkSession, root: str) -> DataFrame:
    """Cells with a setup but no output."""
    return va.check_setup(_wide(spark, root))


def check_safety_stock(spark: SparkSession, root: str) -> DataFrame:
    """Cells claiming full service below safety stock."""
    return va.check_safety_stock(_wide(spark, root), _stock(spark, root))


def check_stock_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Cells with stock and backlog at once."""
    return va.check_stock_backlog(_wide(spark, root))


def check_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Site weeks over capacity."""
    return va.check_capacity(_wide(spark, root), _capacity(spark, root))


def check_demand(spark: SparkSession, root: str) -> DataFrame:
    """Variants whose output and unmet orders fall short of orders."""
    return va.check_demand(_wide(spark, root), _ogrid(spark, root))


def check_plan_rules(spark: SparkSession, root: str) -> DataFrame:
    """Cells breaking the plan rules."""
    return va.check_plan_rules(_wide(spark, root), _ogrid(spark, root), _capacity(spark, root),
                               forecast_grid(spark, root), PLAN_HORIZON)


def validation_results(spark: SparkSession, root: str,
                       wide: DataFrame | None = None) -> dict[str, DataFrame]:
    wide = _wide(spark, root) if wide is None else wide
    ogrid, capacity = _ogrid(spark, root), _capacity(spark, root)
    return {
        "setup": va.check_setup(wide),
        "safety_stock": va.check_safety_stock(wide, _stock(spark, root)),
        "stock_backlog": va.check_stock_backlog(wide),
        "capacity": va.check_capacity(wide, capacity),
        "demand": va.check_demand(wide, ogrid),
        "plan_rules": va.check_plan_rules(wide, ogrid, capacity, forecast_grid(spark, root), PLAN_HORIZON),
    }


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations per scenario and check."""
    scenarios = read_table(spark, root, "solver_values").select("scenario")
    # The six checks read the wide plan table: compute it once.
    wide = materialise(_wide(spark, root))
    return va.validation_summary(scenarios, validation_results(spark, root, wide))


# -------------------------------------------------------------------- KPIs

def kpi_objectives(spark: SparkSession, root: str) -> DataFrame:
    """Rounded service and revenue of each scenario's representative plans."""
    ranked = _ranked(spark, root)
    return kp.kpi_objectives(ranked, pa.representative_iterations(ranked))


def kpi_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Mean utilisation before week 50 of each scenario's representative plans."""
    return kp.kpi_utilisation(_by_site(spark, root), _capacity(spark, root), _reps(spark, root), PLAN_HORIZON)


def kpi_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Lane fill-rate mean and spread of each scenario's representative plans."""
    return kp.kpi_fill_rate(_by_variant(spark, root), _ogrid(spark, root), _reps(spark, root))


def pareto_points(spark: SparkSession, root: str) -> DataFrame:
    """Every plan labelled dominated, front or chosen."""
    return kp.pareto_points(_ranked(spark, root))


def pareto_compare(spark: SparkSession, root: str) -> DataFrame:
    """Undominated plans of all scenarios."""
    return kp.pareto_compare(_ranked(spark, root))


def allocation_split(spark: SparkSession, root: str) -> DataFrame:
    """Weekly output split, orders and capacity of each scenario's chosen plan."""
    return kp.allocation_split(_by_site(spark, root), _by_variant(spark, root), _ogrid(spark, root),
                               _capacity(spark, root), _ranked(spark, root), PLAN_HORIZON)


def utilisation_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Weekly utilisation of every plan after the first."""
    return kp.utilisation_by_period(_by_site(spark, root), _capacity(spark, root))


def utilisation_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Mean utilisation beside revenue and stock service per plan."""
    util = kp.utilisation_by_period(_by_site(spark, root), _capacity(spark, root))
    return kp.utilisation_vs_revenue(util, solution_totals(spark, root))


def fill_rate_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate, stock service and price of each variant along the trade-off curve."""
    long = _long(spark, root)
    variants, prices, customers = _read(spark, root, "product_variants", "prices", "customer_countries")
    s_values = sol.select_variable(long, "s").select("scenario", "iteration", "customer_id",
                                                     "product_id", "value")
    return kp.fill_rate_trajectory(_by_variant(spark, root), s_values, _ogrid(spark, root),
                                   pm.unit_prices(variants, prices), pr.customer_directory(customers),
                                   fc.product_labels(variants))


def normalised_service(spark: SparkSession, root: str) -> DataFrame:
    """Service of every plan scaled over all scenarios."""
    return kp.normalised_service(_ranked(spark, root))


def normalised_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of every plan scaled over all scenarios."""
    return kp.normalised_revenue(_ranked(spark, root))


def normalised_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean lane fill rate of every plan scaled over all scenarios."""
    return kp.normalised_fill_rate(_by_variant(spark, root), _ogrid(spark, root))


def normalised_setup_cost(spark: SparkSession, root: str) -> DataFrame:
    """Setups of every plan after the first, scaled so fewer score higher."""
    return kp.normalised_setup_cost(sol.select_variable(_long(spark, root), "y"))


def _profile(spark: SparkSession, root: str, ranked: DataFrame) -> DataFrame:
    cells, ogrid = _by_variant(spark, root), _ogrid(spark, root)
    return kp.scenario_profile(
        pa.representative_iterations(ranked), kp.normalised_service(ranked),
        kp.normalised_revenue(ranked), kp.normalised_fill_rate(cells, ogrid),
        kp.normalised_setup_cost(sol.select_variable(_long(spark, root), "y")))


def scenario_profile(spark: SparkSession, root: str) -> DataFrame:
    """Normalised scores of each scenario's representative plans."""
    return _profile(spark, root, _ranked(spark, root))


def mean_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Mean line capacity per week."""
    return kp.mean_capacity(read_table(spark, root, "line_capacity"))


def optimal_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    """Each scenario's chosen plan and its totals."""
    return kp.optimal_by_scenario(_ranked(spark, root))


def _front_fill(spark: SparkSession, root: str, ranked: DataFrame) -> DataFrame:
    d_values = sol.select_variable(_long(spark, root), "d").select(
        "scenario", "iteration", "customer_id", "product_id", "value")
    return kp.front_fill_rates(_by_variant(spark, root), d_values, _ogrid(spark, root), ranked)


def front_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """Fill rates per variant of every undominated plan."""
    return _front_fill(spark, root, _ranked(spark, root))


def _scenario_names(spark: SparkSession, root: str) -> list[str]:
    """Scenario names of the solver output: a handful of values, used as pivot columns."""
    names = read_table(spark, root, "solver_values").select("scenario").distinct().collect()
    return sorted(r[0] for r in names)


def optimal_fill_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Variant by scenario fill rates of the chosen plans."""
    ranked = _ranked(spark, root)
    return kp.optimal_fill_pivot(_front_fill(spark, root, ranked), ranked, _scenario_names(spark, root))


def customer_fill_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Fill rates of one customer by product and iteration, per scenario."""
    return kp.customer_fill_pivot(front_fill_rates(spark, root), scenarios=_scenario_names(spark, root))


def fill_rate_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of fill rates in each scenario's chosen plan."""
    ranked = _ranked(spark, root)
    return kp.fill_rate_distribution(_front_fill(spark, root, ranked), ranked)


# ----------------------------------------------------------------- profile

def distinct_geographies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct regions and countries of the affiliates."""
    return pr.distinct_geographies(read_table(spark, root, "customer_countries"))


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer and country."""
    return pr.customer_directory(read_table(spark, root, "customer_countries"))


def customer_map_points(spark: SparkSession, root: str) -> DataFrame:
    """Stock-holding affiliates with yearly demand and their country's coordinates, for a map."""
    customers, forecast, places = _read(spark, root, "customer_countries", "forecast", "places")
    return pr.customer_map_points(customers, forecast, places)


def lead_time_review(spark: SparkSession, root: str) -> DataFrame:
    """Planned transport times beside those of actual deliveries, per customer."""
    return pr.lead_time_review(lane_lead_times(spark, root), read_table(spark, root, "shipments"))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The 25 countries with the highest 2025 forecast demand."""
    forecast, customers = _read(spark, root, "forecast", "customer_countries")
    return pr.top_countries(forecast, customers)


def variant_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue variant with its 2025 demand and region."""
    variants, forecast, customers = _read(spark, root, "product_variants", "forecast", "customer_countries")
    return pr.variant_demand(variants, forecast, customers)


def demand_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """2025 demand by region, product and both."""
    return pr.demand_breakdown(variant_demand(spark, root))


def shipments_with_region(spark: SparkSession, root: str) -> DataFrame:
    """Shipments with country group and region."""
    shipments, customers = _read(spark, root, "shipments", "customer_countries")
    return pr.shipments_with_region(shipments, customers)


def lead_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Lead-time box statistics per region and transport mode."""
    return pr.lead_time_distribution(shipments_with_region(spark, root))


# ------------------------------------------------------------- allocation


# ----------------------------------------------------------------- reviews
