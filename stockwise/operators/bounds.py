"""How good a site's plan could be at best, to judge the plans that the allocation finds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.stats import running_total
from stockwise.settings import DEFAULT_SETTINGS

LANE = ("site", "customer_id", "product_id")


def _lane_orders(ogrid: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders over the horizon and price (0 if unknown) of every variant."""
    return (ogrid.groupBy(*LANE, "affiliate_type").agg(F.sum("demand").alias("demand"))
            .join(prices, ["customer_id", "affiliate_type", "product_id"], "left")
            .withColumn("price", F.coalesce("price", F.lit(0.0))))


def site_bounds(ogrid: DataFrame, committed: DataFrame, prices: DataFrame,
                penalty: float = DEFAULT_SETTINGS.penalty) -> DataFrame:
    """Per site the highest objective that any plan could reach with the capacity left after committed orders.

    Setups and minimum batches are left out and quantities may be fractions, so
    capacity is worth the same in every week: a unit of an open order earns its
    price and saves the penalty, any other unit earns the site's best price.
    Filling orders by price while they earn more than that is then optimal.
    """
    orders = _lane_orders(ogrid, prices)
    room = committed.groupBy("site").agg(F.sum(F.when(~F.col("infeasible"), F.col("residual")).otherwise(0.0)).alias("room"))
    stocked = F.col("affiliate_type") == 1
    sums = orders.groupBy("site").agg(
        F.sum(F.when(~stocked, F.col("price") * F.col("demand")).otherwise(0.0)).alias("committed_revenue"),
        F.sum(F.when(stocked, F.col("demand")).otherwise(0)).alias("open"),
        F.max(F.when(stocked, F.greatest(F.col("price"), F.lit(0.0)))).alias("best"))
    sites = sums.join(room, "site", "left").withColumn("room", F.coalesce("room", F.lit(0.0)))
    worth = orders.where(stocked & (F.col("demand") > 0)).join(sites, "site").where(F.col("price") + penalty > F.col("best"))
    filled = running_total(worth, ["site"], [F.col("price").desc(), F.col("customer_id"), F.col("product_id")], F.col("demand"))
    taken = F.least(F.col("demand"), F.greatest(F.col("room") - (F.col("_run") - F.col("demand")), F.lit(0.0))).cast("double")
    gains = filled.groupBy("site").agg(F.sum(taken * (F.col("price") + penalty - F.col("best"))).alias("gain"))
    return sites.join(gains, "site", "left").select(
        "site", (F.col("committed_revenue") - penalty * F.col("open") + F.coalesce(F.col("best") * F.col("room"), F.lit(0.0))
                 + F.coalesce("gain", F.lit(0.0))).alias("bound"))


def plan_gaps(plans: DataFrame, shares: list[int], ogrid: DataFrame, bounds: DataFrame, prices: DataFrame,
              penalty: float = DEFAULT_SETTINGS.penalty) -> DataFrame:
    """Per candidate plan and site: its objective, the site's bound and the gap between them.

    ``plans`` holds the candidates' cells.  A site's objective is the revenue of
    its cells less the penalty on stock-lane orders left unproduced.
    """
    made = plans.groupBy(F.col("candidate").alias("tenths"), *LANE, "affiliate_type").agg(F.sum("qty").alias("qty"))
    every = F.explode(F.array(*[F.lit(t) for t in shares])).alias("tenths")
    lanes = _lane_orders(ogrid, prices).select("*", every).join(made, ["tenths", *LANE, "affiliate_type"], "left")
    qty = F.coalesce("qty", F.lit(0))
    unmet = F.when(F.col("affiliate_type") == 1, F.greatest(F.col("demand") - qty, F.lit(0))).otherwise(0)
    totals = lanes.groupBy("tenths", "site").agg(F.sum(qty * F.col("price") - penalty * unmet).alias("objective"))
    return totals.join(bounds, "site").select(
        "tenths", "site", "objective", "bound",
        F.greatest(F.round(F.col("bound") - F.col("objective"), 4), F.lit(0.0)).alias("gap"))
