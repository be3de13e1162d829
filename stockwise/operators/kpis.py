"""Plan KPIs and scenario comparison: the tables behind the planning reports.

Inputs are the ranked runs (``rank_iterations``), the plan cells (x values
per run and cell, as doubles) and the planning parameters.  Run-level
tables hold one row per plan and are small; cell-level work is grouped by
run and variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.columns import round_half_even
from stockwise.functions.stats import box_statistics, min_max_over
from stockwise.operators.parameters import with_horizon
from stockwise.settings import Horizon

RUN = ("scenario", "iteration")
VARIANT = ("site", "customer_id", "affiliate_type", "product_id")
PAIR = ("customer_id", "product_id")


def representative_runs(reps: DataFrame) -> DataFrame:
    """Representative (scenario, role, iteration) rows that name an iteration."""
    return reps.where(F.col("iteration").isNotNull())


def run_capacity(cells: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per run and week, capacity summed over the sites the run plans.

    Site capacity has one row per site and week, a size fixed by the
    production network and the horizon; the join broadcasts it when its
    measured size allows.
    """
    sites = cells.select(*RUN, "site").distinct()
    return (sites.join(capacity.select("site", "period", "capacity"), "site")
            .groupBy(*RUN, "period").agg(F.sum("capacity").cast("bigint").alias("capacity")))


def lane_fill(cells: DataFrame, ogrid: DataFrame) -> DataFrame:
    """Per run and variant with plan cells: output, orders over the horizon, and their ratio.

    ``cells`` may be plan cells or their totals by variant.
    """
    made = cells.groupBy(*RUN, *VARIANT).agg(F.sum("qty").alias("qty"))
    demand = ogrid.groupBy(*VARIANT).agg(F.sum("demand").alias("demand"))
    j = made.join(demand, list(VARIANT), "left")
    return j.withColumn("fill", F.try_divide(F.col("qty"), F.col("demand").cast("double")))


def kpi_objectives(ranked: DataFrame, reps: DataFrame) -> DataFrame:
    """Service (2 decimals) and revenue (whole units) of each scenario's representative plans."""
    j = representative_runs(reps).join(ranked.select(*RUN, "service", "revenue"), list(RUN))
    return j.select("scenario", "role", "iteration",
                    round_half_even("service", 2).alias("service"),
                    round_half_even("revenue", 0).alias("revenue"))


def kpi_utilisation(cells: DataFrame, capacity: DataFrame, reps: DataFrame,
                    horizon: Horizon, cutoff: int | None = None) -> DataFrame:
    """Mean weekly utilisation (output over capacity, setups excluded) before ``cutoff``."""
    cutoff = horizon.scored_before if cutoff is None else cutoff
    runs = representative_runs(reps)
    # Three plans per scenario at most: small, so adaptive execution broadcasts it.
    chosen = cells.join(runs.select(*RUN).distinct(), list(RUN), "left_semi")
    cap = run_capacity(chosen, capacity).where(F.col("period") < cutoff)
    made = chosen.groupBy(*RUN, "period").agg(F.sum("qty").alias("_qty"))
    u = (cap.join(made, [*RUN, "period"], "left")
         .withColumn("_u", F.try_divide(F.coalesce(F.col("_qty"), F.lit(0.0)),
                                        F.col("capacity").cast("double"))))
    mean = u.groupBy(*RUN).agg(F.avg("_u").alias("_mean"))
    return (runs.join(mean, list(RUN), "left")
            .select("scenario", "role", "iteration",
                    round_half_even("_mean", 5).alias("utilisation")))


def kpi_fill_rate(cells: DataFrame, ogrid: DataFrame, reps: DataFrame) -> DataFrame:
    """Mean and population deviation of lane fill rates (3 decimals), and lanes without orders."""
    runs = representative_runs(reps)
    chosen = cells.join(runs.select(*RUN).distinct(), list(RUN), "left_semi")
    stats = lane_fill(chosen, ogrid).groupBy(*RUN).agg(
        F.avg("fill").alias("_mean"), F.stddev_pop("fill").alias("_std"),
        F.count_if(F.col("fill").isNull()).alias("skipped"))
    return (runs.join(stats, list(RUN), "left")
            .select("scenario", "role", "iteration",
                    round_half_even("_mean", 3).alias("mean_fill"),
                    round_half_even("_std", 3).alias("std_fill"),
                    F.coalesce(F.col("skipped"), F.lit(0)).cast("bigint").alias("skipped")))


def pareto_points(ranked: DataFrame) -> DataFrame:
    """Every plan's service and revenue labelled dominated, front or chosen."""
    label = (F.when(F.col("pareto_class") == 2, "chosen")
             .when(F.col("pareto_class") == 0, "front").otherwise("dominated"))
    return ranked.select(*RUN, "service", "revenue", label.alias("label"))


def pareto_compare(ranked: DataFrame) -> DataFrame:
    """Undominated plans of all scenarios, the chosen ones marked."""
    return (ranked.where(F.col("pareto_class").isin(0, 2))
            .select(*RUN, "service", "revenue", (F.col("pareto_class") == 2).alias("chosen")))


def allocation_split(cells: DataFrame, variants: DataFrame, ogrid: DataFrame, capacity: DataFrame,
                     ranked: DataFrame, horizon: Horizon) -> DataFrame:
    """Per week of each scenario's chosen plan: output by affiliate type, orders and capacity.

    ``cells`` may be totals by site, week and type; ``variants`` holds those
    with plan cells per run.
    """
    chosen_runs = ranked.where(F.col("optimal") == 1).select(*RUN)
    # One chosen plan per scenario: small, so adaptive execution broadcasts it.
    chosen = cells.join(chosen_runs, list(RUN), "left_semi")
    made = chosen.groupBy(*RUN, "period").agg(
        F.sum(F.when(F.col("affiliate_type") == 0, F.col("qty"))).alias("_t0"),
        F.sum(F.when(F.col("affiliate_type") == 1, F.col("qty"))).alias("_t1"))
    demand = (variants.join(chosen_runs, list(RUN), "left_semi").select(*RUN, *VARIANT).join(ogrid, list(VARIANT))
              .groupBy(*RUN, "period").agg(F.sum("demand").alias("_demand")))
    cap = run_capacity(chosen, capacity)
    grid = with_horizon(chosen_runs, horizon)
    out = (grid.join(made, [*RUN, "period"], "left").join(demand, [*RUN, "period"], "left")
           .join(cap, [*RUN, "period"], "left"))
    return out.select(*RUN, "period",
                      F.coalesce(F.col("_t0"), F.lit(0.0)).alias("type0_qty"),
                      F.coalesce(F.col("_t1"), F.lit(0.0)).alias("type1_qty"),
                      F.coalesce(F.col("_demand"), F.lit(0)).cast("bigint").alias("demand"),
                      F.col("capacity").cast("bigint").alias("capacity"))


def utilisation_by_period(cells: DataFrame, capacity: DataFrame) -> DataFrame:
    """Output over capacity per run after the first and week with plan cells."""
    later = cells.where(F.col("iteration") > 1)
    made = later.groupBy(*RUN, "period").agg(F.sum("qty").alias("_qty"))
    cap = run_capacity(later, capacity)
    return (made.join(cap, [*RUN, "period"], "left")
            .select(*RUN, "period",
                    F.try_divide(F.col("_qty"), F.col("capacity").cast("double")).alias("utilisation")))


def utilisation_vs_revenue(util: DataFrame, totals: DataFrame) -> DataFrame:
    """Mean weekly utilisation of each run after the first beside its revenue and stock service."""
    mean = util.groupBy(*RUN).agg(F.avg("utilisation").alias("mean_utilisation"))
    return (mean.join(totals.select(*RUN, "revenue", "s_total"), list(RUN), "left")
            .select(*RUN, "mean_utilisation", "revenue", "s_total"))


def fill_rate_trajectory(cells: DataFrame, stock_values: DataFrame, ogrid: DataFrame,
                         prices: DataFrame, directory: DataFrame, labels: DataFrame) -> DataFrame:
    """Per run after the first and (customer, product): fill rate, mean stock service, price, labels.

    ``stock_values`` holds the s values (scenario, iteration, customer_id,
    product_id, value); ``prices`` the unit prices per (customer, type,
    product); ``directory`` (customer_id, country); ``labels`` the product
    labels.  Orders and prices are those of all the variant's types, planned in
    the run or not.  max_fill is the highest fill over all rows.
    """
    later = cells.where(F.col("iteration") > 1)
    made = later.groupBy(*RUN, *PAIR).agg(F.sum("qty").alias("_qty"))
    demand = ogrid.groupBy(*PAIR).agg(F.sum("demand").alias("_demand"))
    price = prices.groupBy(*PAIR).agg(F.avg("price").alias("price"))
    service = stock_values.groupBy(*RUN, *PAIR).agg(F.avg("value").alias("_service"))
    country = directory.groupBy("customer_id").agg(F.min("country").alias("country"))
    out = (made.join(demand, list(PAIR), "left").join(price, list(PAIR), "left")
           .join(service, [*RUN, *PAIR], "left")
           .join(country, "customer_id", "left")
           .join(labels.select("product_id", "label"), "product_id", "left"))
    fill = F.when(F.col("_demand") > 0, F.col("_qty") / F.col("_demand").cast("double"))
    out = out.select(*RUN, *PAIR, fill.alias("fill"),
                     F.coalesce(F.col("_service"), F.lit(1.0)).alias("mean_service"),
                     "price", "country", "label")
    # The highest fill over all rows, as a scalar subquery beside every row.
    return out.withColumn("max_fill", out.agg(F.max("fill")).scalar())


def normalised_service(ranked: DataFrame) -> DataFrame:
    """Service of every plan scaled to 0..1 over all scenarios."""
    return min_max_over(ranked.select(*RUN, "service"), "service").select(*RUN, "score")


def normalised_revenue(ranked: DataFrame) -> DataFrame:
    """Revenue of every plan scaled to 0..1 over all scenarios."""
    return min_max_over(ranked.select(*RUN, "revenue"), "revenue").select(*RUN, "score")


def mean_fill(cells: DataFrame, ogrid: DataFrame) -> DataFrame:
    """Mean fill rate of lanes with orders per plan."""
    return lane_fill(cells, ogrid).groupBy(*RUN).agg(
        F.avg(F.when(F.col("demand") > 0, F.col("fill"))).alias("mean_fill"))


def normalised_fill_rate(cells: DataFrame, ogrid: DataFrame) -> DataFrame:
    """Mean fill rate of lanes with orders per plan, scaled to 0..1 over all plans."""
    return min_max_over(mean_fill(cells, ogrid), "mean_fill").select(*RUN, "mean_fill", "score")


def normalised_setup_cost(setups: DataFrame) -> DataFrame:
    """Setups per plan after the first, scaled so that fewer setups score higher.

    ``setups`` has one row per y value (scenario, iteration, value).
    """
    per_run = (setups.where(F.col("iteration") > 1)
               .groupBy(*RUN).agg(F.sum("value").alias("setups")))
    scaled = min_max_over(per_run, "setups", "_scaled")
    return scaled.select(*RUN, "setups", (F.lit(1.0) - F.col("_scaled")).alias("score"))


def scenario_profile(reps: DataFrame, service: DataFrame, revenue: DataFrame,
                     fill: DataFrame, setup: DataFrame) -> DataFrame:
    """The four normalised scores of each scenario's first, last and chosen plans."""
    runs = representative_runs(reps)
    out = (runs.join(service.withColumnRenamed("score", "service_score"), list(RUN), "left")
           .join(revenue.withColumnRenamed("score", "revenue_score"), list(RUN), "left")
           .join(fill.select(*RUN, F.col("score").alias("fill_score")), list(RUN), "left")
           .join(setup.select(*RUN, F.col("score").alias("setup_score")), list(RUN), "left"))
    return out.select("scenario", "role", "iteration", "service_score", "revenue_score",
                      "fill_score", "setup_score")


def mean_capacity(lines: DataFrame) -> DataFrame:
    """Mean line capacity per week over all line rows."""
    return lines.groupBy("period").agg(F.avg("capacity").alias("mean_capacity"))


def optimal_by_scenario(ranked: DataFrame) -> DataFrame:
    """Each scenario's chosen plan with its four totals."""
    return (ranked.where(F.col("optimal") == 1)
            .select("scenario", "iteration", "s_total", "backlog_total", "service", "revenue"))


def front_fill_rates(cells: DataFrame, unmet_values: DataFrame, ogrid: DataFrame,
                     ranked: DataFrame) -> DataFrame:
    """Output, unmet orders, orders and fill rate per (customer, product) of every undominated plan.

    ``unmet_values`` holds the d values (scenario, iteration, customer_id,
    product_id, value).
    """
    front = ranked.where(F.col("pareto_class").isin(0, 2)).select(*RUN)
    # One row per undominated plan, bounded by the number of plans.
    chosen = cells.join(front, list(RUN), "left_semi")
    made = chosen.groupBy(*RUN, *PAIR).agg(F.sum("qty").alias("qty"))
    variants = chosen.select(*RUN, *VARIANT).distinct()
    demand = (variants.join(ogrid.groupBy(*VARIANT).agg(F.sum("demand").alias("_d")), list(VARIANT))
              .groupBy(*RUN, *PAIR).agg(F.sum("_d").alias("_demand")))
    unmet = unmet_values.groupBy(*RUN, *PAIR).agg(F.sum("value").alias("_unmet"))
    out = (made.join(demand, [*RUN, *PAIR], "left").join(unmet, [*RUN, *PAIR], "left"))
    d = F.coalesce(F.col("_demand"), F.lit(0)).cast("bigint")
    return out.select(*RUN, *PAIR, "qty", F.coalesce(F.col("_unmet"), F.lit(0.0)).alias("unmet"),
                      d.alias("demand"),
                      F.when(d != 0, F.col("qty") / d.cast("double")).alias("fill"))


def optimal_fill_pivot(front_fill: DataFrame, ranked: DataFrame,
                       scenarios: list[str] | None = None) -> DataFrame:
    """(customer, product) by scenario matrix of fill rates in each scenario's chosen plan.

    ``scenarios`` names the columns; without it Spark finds them first.
    """
    chosen = ranked.where(F.col("optimal") == 1).select(*RUN)
    rows = front_fill.join(chosen, list(RUN), "left_semi")
    return rows.groupBy(*PAIR).pivot("scenario", scenarios).agg(F.first("fill"))


def customer_fill_pivot(front_fill: DataFrame, customer: str | None = None,
                        scenarios: list[str] | None = None) -> DataFrame:
    """One customer's fill rate by product and iteration, one column per scenario.

    Without ``customer`` the lowest customer id present is shown; ``scenarios``
    names the columns.
    """
    if customer is None:
        pick = front_fill.agg(F.min("customer_id").alias("customer_id"))
        rows = front_fill.join(pick, "customer_id", "left_semi")
    else:
        rows = front_fill.where(F.col("customer_id") == customer)
    return (rows.groupBy("customer_id", "product_id", "iteration").pivot("scenario", scenarios)
            .agg(F.first("fill")))


def fill_rate_distribution(front_fill: DataFrame, ranked: DataFrame) -> DataFrame:
    """Box statistics of variant fill rates in each scenario's chosen plan."""
    chosen = ranked.where(F.col("optimal") == 1).select(*RUN)
    rows = front_fill.join(chosen, list(RUN), "left_semi")
    return box_statistics(rows, ["scenario"], "fill").select(
        "scenario", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")




def fill_by_customer(by_variant: DataFrame, ranked: DataFrame) -> DataFrame:
    """Box statistics of each customer's fill rates along every scenario's trade-off curve.

    ``by_variant`` holds output and orders per run and variant.  A customer has
    one fill rate for each undominated plan and product with orders;
    ``chosen_median`` is the median over those of the chosen plan.
    """
    front = ranked.where(F.col("pareto_class").isin(0, 2)).select(*RUN, "optimal")
    totals = (by_variant.groupBy(*RUN, *PAIR).agg(F.sum("qty").alias("qty"), F.sum("demand").alias("demand"))
              .where(F.col("demand") != 0).join(front, list(RUN)))
    fill = totals.withColumn("fill", F.col("qty") / F.col("demand").cast("double"))
    key = ["scenario", "customer_id"]
    chosen = box_statistics(fill.where(F.col("optimal") == 1), key, "fill").select(*key, F.col("median").alias("chosen_median"))
    return (box_statistics(fill, key, "fill").join(chosen, key, "left")
            .select(*key, "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                    "whisker_low", "whisker_high", "outliers", "chosen_median"))
