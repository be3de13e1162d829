"""Demand and lead-time profile of the planning data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.stats import box_statistics


def one_row_per_customer(customers: DataFrame) -> DataFrame:
    """Affiliates reduced to one row per customer: the row with the lowest affiliate type.

    The affiliate list is one row per country office, so it is small and
    bounded by the number of affiliates.
    """
    attrs = F.struct("affiliate_type", "country", "region", "country_group")
    return (customers.groupBy("customer_id").agg(F.min(attrs).alias("_a"))
            .select("customer_id", "_a.affiliate_type", "_a.country", "_a.region", "_a.country_group"))


def dataset_summary(variants: DataFrame, lines: DataFrame, forecast: DataFrame,
                    lead_times: DataFrame, year: int = 2025) -> DataFrame:
    """Distinct products, customers, lines and sites; the year's forecast demand; mean lead time."""
    v = variants.agg(F.count_distinct("product_id").alias("products"),
                     F.count_distinct("customer_id").alias("customers"))
    ln = lines.agg(F.count_distinct("line_id").alias("lines"), F.count_distinct("site").alias("sites"))
    d = forecast.where(F.col("fiscal_year") == year).agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("demand"))
    lt = lead_times.agg(F.avg("lead_days").alias("mean_lead_days"))
    # Each table gives one row; the other three are scalar subqueries beside it.
    return v.select("products", "customers",
                    ln.select("lines").scalar().alias("lines"),
                    ln.select("sites").scalar().alias("sites"),
                    d.scalar().alias("demand"), lt.scalar().alias("mean_lead_days"))


def distinct_geographies(customers: DataFrame) -> DataFrame:
    """Distinct sales regions and countries as (dimension, value)."""
    pairs = F.array(F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
                    F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")))
    out = customers.select(F.explode(pairs).alias("p")).select("p.dimension", "p.value")
    return out.where(F.col("value").isNotNull()).distinct()


def customer_directory(customers: DataFrame) -> DataFrame:
    """One row per customer and country with its summed affiliate type."""
    return (customers.groupBy("customer_id", "country")
            .agg(F.sum("affiliate_type").cast("bigint").alias("affiliate_type")))


def yearly_demand(forecast: DataFrame, year: int) -> DataFrame:
    """Forecast volume of ``year`` per customer and product."""
    return (forecast.where(F.col("fiscal_year") == year)
            .groupBy("customer_id", "product_id").agg(F.sum("volume").alias("demand")))


def customer_map_points(customers: DataFrame, forecast: DataFrame, places: DataFrame | None = None,
                        year: int = 2025) -> DataFrame:
    """Stock-holding affiliates with coordinates and yearly demand, plus the bounding box.

    ``places`` (country, latitude, longitude) supplies coordinates; without
    it they are NULL.  With it, affiliates without a country, region or
    coordinates are left out; those without demand stay, with NULL.
    """
    stock = (one_row_per_customer(customers.where(F.col("affiliate_type") == 1))
             .select("customer_id", "country", "region"))
    demand = (forecast.where(F.col("fiscal_year") == year)
              .groupBy("customer_id").agg(F.sum("volume").cast("bigint").alias("demand")))
    points = stock.join(demand, "customer_id", "left")
    if places is not None:
        # One row per country: bounded by the number of countries.
        points = (points.join(places.select("country", "latitude", "longitude"),
                              "country", "left")
                  .dropna(subset=["country", "region", "latitude", "longitude"]))
    else:
        points = (points.withColumn("latitude", F.lit(None).cast("double"))
                  .withColumn("longitude", F.lit(None).cast("double")))
    # The bounding box: four scalar subqueries over the points, beside every point.
    box = [points.agg(agg(c)).scalar().alias(name) for name, agg, c in (
        ("min_latitude", F.min, "latitude"), ("max_latitude", F.max, "latitude"),
        ("min_longitude", F.min, "longitude"), ("max_longitude", F.max, "longitude"))]
    return points.select("customer_id", "country", "region", "latitude", "longitude", "demand", *box)


def top_countries(forecast: DataFrame, customers: DataFrame, year: int = 2025, k: int = 25) -> DataFrame:
    """The k countries with the highest yearly forecast demand; rank 1 highest, ties by name."""
    ctry = one_row_per_customer(customers).select("customer_id", "country")
    per_customer = (forecast.where(F.col("fiscal_year") == year)
                    .groupBy("customer_id").agg(F.sum("volume").alias("_d")))
    totals = (per_customer.join(ctry, "customer_id")
              .groupBy("country").agg(F.sum("_d").cast("bigint").alias("demand")))
    order = [F.col("demand").desc(), F.col("country").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "country", "demand")


def variant_demand(variants: DataFrame, forecast: DataFrame, customers: DataFrame,
                   year: int = 2025) -> DataFrame:
    """Each catalogue (customer, product) with its yearly demand, country and region."""
    pairs = variants.select("customer_id", "product_id").distinct()
    ctry = one_row_per_customer(customers).select("customer_id", "country", "region")
    return (pairs.join(yearly_demand(forecast, year), ["customer_id", "product_id"], "left")
            .join(ctry, "customer_id", "left")
            .select("customer_id", "product_id", F.col("demand").cast("bigint").alias("demand"),
                    "country", "region"))


def demand_breakdown(vdemand: DataFrame) -> DataFrame:
    """Yearly demand by region, by product, and by both (NULL region is a group of its own)."""
    demand = F.coalesce(F.col("demand"), F.lit(0))
    g = (vdemand.withColumn("_d", demand)
         .groupingSets([["region"], ["product_id"], ["region", "product_id"]], "region", "product_id")
         .agg(F.sum("_d").cast("bigint").alias("demand"), F.grouping_id().alias("_gid")))
    name = (F.when(F.col("_gid") == 1, "region").when(F.col("_gid") == 2, "product")
            .otherwise("region_product"))
    return g.select(name.alias("grouping"), "region", "product_id", "demand")


def shipments_with_region(shipments: DataFrame, customers: DataFrame) -> DataFrame:
    """Every shipment with its customer's country group and sales region."""
    ctry = one_row_per_customer(customers).select("customer_id", "country_group", "region")
    # One row per affiliate: bounded by the number of affiliates.
    return (shipments.join(ctry, "customer_id", "left")
            .select("shipment_id", "customer_id", "delivered_at", "mode", "lead_days",
                    "country_group", "region"))


def lead_time_review(planned: DataFrame, shipments: DataFrame) -> DataFrame:
    """Planned transport days beside those of deliveries per customer, and how many came later than planned.

    ``planned`` has one row per site and customer; a customer's plan is their
    mean.  Deliveries are first counted per distinct lead time, so that a large
    customer's shipments are summed before they meet the plan.
    """
    plans = planned.groupBy("customer_id").agg(F.avg("lead_days").alias("planned_days")).where("planned_days is not null")
    days = (shipments.where(F.col("lead_days").isNotNull()).groupBy("customer_id", "lead_days")
            .agg(F.count("*").alias("n")))
    both = days.join(plans, "customer_id", "full")
    late = F.sum(F.when(F.col("lead_days") > F.col("planned_days") + 1e-6, F.col("n")).otherwise(0))
    return (both.groupBy("customer_id").agg(
        F.first("planned_days").alias("planned_days"), F.coalesce(F.sum("n"), F.lit(0)).alias("deliveries"),
        (F.sum(F.col("lead_days") * F.col("n")) / F.sum("n")).alias("actual_days"), late.alias("late"))
        .withColumn("late", F.when(F.col("planned_days").isNotNull(), F.col("late"))))


def lead_time_distribution(shipped: DataFrame) -> DataFrame:
    """Box statistics of realised lead time per sales region and transport mode."""
    stats = box_statistics(shipped, ["region", "mode"], "lead_days")
    return stats.select("region", "mode", "n", "q1", "median", "q3", "whisker_low",
                        "whisker_high", "outliers")
