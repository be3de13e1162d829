"""Plan validation: rows of a solved plan that break a planning rule.

Checks run on the wide plan table with solver values still as doubles, so
rounding cannot hide a violation; ``tolerance`` absorbs solver noise.  A
comparison with a missing value is not a violation.  Each check returns the
violating rows; ``validation_summary`` counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.settings import DEFAULT_SETTINGS, Horizon

RUN = ("scenario", "iteration")
CELL = ("site", "customer_id", "affiliate_type", "product_id", "period")
TOL = DEFAULT_SETTINGS.tolerance


def _true(cond):
    return F.coalesce(cond, F.lit(False))


def check_setup(wide: DataFrame, tol: float = TOL) -> DataFrame:
    """Cells that set up a batch without producing (qty <= 0 and setup > tol)."""
    bad = _true((F.col("qty") <= 0) & (F.col("setup") > tol))
    return wide.where(bad).select(*RUN, *CELL, "qty", "setup")


def check_safety_stock(wide: DataFrame, stock: DataFrame, tol: float = TOL) -> DataFrame:
    """Cells claiming full stock service while stock is below the safety target."""
    full = wide.where(F.col("stock_service") == 1)
    j = full.join(stock.select("customer_id", "product_id", "safety_stock"), ["customer_id", "product_id"])
    return j.where(F.col("safety_stock") > F.col("on_hand") + tol).select(*RUN, *CELL, "on_hand", "stock_service", "safety_stock")


def check_stock_backlog(wide: DataFrame, tol: float = TOL) -> DataFrame:
    """Cells with stock on hand and backlog at once."""
    bad = _true((F.col("on_hand") > tol) & (F.col("backlog") > tol))
    return wide.where(bad).select(*RUN, *CELL, "on_hand", "backlog")


def check_capacity(wide: DataFrame, capacity: DataFrame, tol: float = TOL) -> DataFrame:
    """Run, site and week where output plus setup loss exceeds capacity (0 if unknown)."""
    # Site capacity has one row per site and week.
    j = wide.join(capacity.select("site", "period", "capacity", "setup_loss"),
                  ["site", "period"], "left")
    used = (j.groupBy(*RUN, "site", "period")
            .agg((F.coalesce(F.sum("qty"), F.lit(0.0))
                  + F.coalesce(F.sum(F.col("setup") * F.col("setup_loss")), F.lit(0.0))).alias("used"),
                 F.max("capacity").alias("capacity")))
    cap = F.coalesce(F.col("capacity"), F.lit(0)).cast("bigint")
    return (used.withColumn("capacity", cap)
            .where(_true(F.col("used") > F.col("capacity") + tol))
            .select(*RUN, "site", "period", "used", "capacity"))


def check_demand(wide: DataFrame, ogrid: DataFrame, tol: float = TOL) -> DataFrame:
    """Variants whose output plus declared unmet orders falls short of their orders."""
    variant = ("site", "customer_id", "affiliate_type", "product_id")
    made = wide.groupBy(*RUN, *variant).agg(
        F.sum("qty").alias("produced"),
        F.coalesce(F.sum("unmet"), F.lit(0.0)).alias("unmet"))
    demand = ogrid.groupBy(*variant).agg(F.sum("demand").cast("bigint").alias("demand"))
    j = made.join(demand, list(variant), "left")
    bad = _true(F.col("produced") + F.col("unmet") + tol < F.col("demand"))
    return j.where(bad).select(*RUN, *variant, "produced", "unmet", "demand")


def check_plan_rules(wide: DataFrame, ogrid: DataFrame, capacity: DataFrame, fgrid: DataFrame,
                     horizon: Horizon, tol: float = TOL) -> DataFrame:
    """Cells breaking rules a solver would enforce, one row per cell and rule.

    type0_exact: a non-stock affiliate's output differs from its orders;
    min_batch: a stock lot below the site's minimum batch;
    setup_missing: output without a setup;
    integral: negative or fractional output;
    backlog_no_forecast: backlog in a scored week without forecast.
    """
    qty, setup = F.col("qty"), F.col("setup")
    # Each rule's table meets only the cells that could break the rule.
    exact = wide.where(F.col("affiliate_type") == 0).select(*RUN, *CELL, "qty").join(ogrid.select(*CELL, "demand"), list(CELL))
    idle = fgrid.where(F.col("forecast") == 0).select("customer_id", "product_id", "period")
    late = wide.where((F.col("backlog") > tol) & (F.col("period") < horizon.scored_before)).select(*RUN, *CELL)
    rules = [
        ("min_batch", (F.col("affiliate_type") == 1) & (qty > tol)
         & (qty + tol < F.col("min_batch") * setup)),
        ("setup_missing", (qty > tol) & (setup < 1 - tol)),
        ("integral", (qty < -tol) | (F.abs(qty - F.round(qty)) > tol)),
    ]
    broken = F.array_compact(F.array(*[F.when(_true(cond), F.lit(name)) for name, cond in rules]))
    # Site capacity has one row per site and week.
    batches = wide.join(capacity.select("site", "period", "min_batch"), ["site", "period"], "left")
    return (batches.select(*RUN, *CELL, F.explode(broken).alias("rule"))
            .unionByName(exact.where(F.abs(qty - F.col("demand")) > tol).select(*RUN, *CELL, F.lit("type0_exact").alias("rule")))
            .unionByName(late.join(idle, ["customer_id", "product_id", "period"])
                         .select(*RUN, *CELL, F.lit("backlog_no_forecast").alias("rule"))))


CHECKS = ("setup", "safety_stock", "stock_backlog", "capacity", "demand", "plan_rules")


def validation_summary(scenarios: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    """Violations per scenario and check, zeros included.

    ``scenarios`` lists the scenarios; ``results`` maps each check name to
    its violating rows (with a scenario column).
    """
    counts = None
    for name in CHECKS:
        c = results[name].groupBy("scenario").agg(F.count(F.lit(1)).alias("violations")) \
            .withColumn("check_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    names = (scenarios.select("scenario").distinct()
             .withColumn("check_name", F.explode(F.array(*[F.lit(n) for n in CHECKS]))))
    return (names.join(counts, ["scenario", "check_name"], "left")
            .select("scenario", "check_name",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))
