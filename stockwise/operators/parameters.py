"""Planning parameters: keyed, dense tables derived from the raw planning inputs.

Each table is unique on its key.  Dense grids (variant x week, site x week)
are a distinct set of keys, each row expanded in place into the horizon's
weeks by a generator, so a grid needs no join and grows only with the keys.
Fact rows are filtered to the horizon before they are aggregated, and
aggregated before they are joined to a grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.settings import Horizon

VARIANT = ("site", "customer_id", "affiliate_type", "product_id")
STOCK_KEY = ("customer_id", "product_id")


def with_horizon(df: DataFrame, horizon: Horizon) -> DataFrame:
    """Each row of ``df`` once per week start .. start + weeks - 1, as column ``period``."""
    weeks = F.sequence(F.lit(horizon.start), F.lit(horizon.end))
    return df.withColumn("period", F.explode(weeks))


def _in_horizon(df: DataFrame, horizon: Horizon) -> DataFrame:
    return df.where(F.col("period").between(horizon.start, horizon.end))


def stock_variants(variants: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs of stock-holding (type 1) variants."""
    return variants.where(F.col("affiliate_type") == 1).select(*STOCK_KEY).distinct()


def first_by_row(df: DataFrame, keys: tuple[str, ...] | list[str], value: str,
                 order: str = "row_id") -> DataFrame:
    """Per key, ``value`` of the row with the lowest ``order`` (a repeated key's valid row)."""
    return df.groupBy(*keys).agg(F.min_by(value, order).alias(value))


def stock_position(variants: DataFrame, inventory: DataFrame, safety: DataFrame) -> DataFrame:
    """Opening stock (summed warehouse rows, 0 if none) and safety stock per stock variant."""
    inv = inventory.groupBy(*STOCK_KEY).agg(F.sum("qty").alias("opening_stock"))
    ss = first_by_row(safety, STOCK_KEY, "safety_stock")
    return (stock_variants(variants)
            .join(inv, list(STOCK_KEY), "left")
            .join(ss, list(STOCK_KEY), "left")
            .select(*STOCK_KEY,
                    F.coalesce(F.col("opening_stock"), F.lit(0)).cast("bigint").alias("opening_stock"),
                    F.col("safety_stock").cast("double").alias("safety_stock")))


def forecast_grid(variants: DataFrame, forecast: DataFrame, horizon: Horizon) -> DataFrame:
    """Weekly forecast of every stock variant over the horizon, zero-filled.

    Forecast rows of any fiscal year with the same week are summed.
    """
    volume = (_in_horizon(forecast, horizon)
              .groupBy(*STOCK_KEY, "period").agg(F.sum("volume").alias("forecast")))
    return (with_horizon(stock_variants(variants), horizon)
            .join(volume, [*STOCK_KEY, "period"], "left")
            .select(*STOCK_KEY, "period",
                    F.coalesce(F.col("forecast"), F.lit(0)).cast("bigint").alias("forecast")))


def site_capacity(variants: DataFrame, lines: DataFrame, horizon: Horizon) -> DataFrame:
    """Per site and week: capacity, changeover, minimum batch and speed summed over all lines.

    ``setup_loss`` (units lost per batch set up) is the product of the summed
    changeover and summed speed.
    """
    sums = (_in_horizon(lines, horizon).groupBy("site", "period")
            .agg(F.sum("capacity").alias("capacity"), F.sum("changeover").alias("changeover"),
                 F.sum("min_batch").alias("min_batch"), F.sum("line_speed").alias("line_speed")))
    grid = with_horizon(variants.select("site").distinct(), horizon)
    out = grid.join(sums, ["site", "period"], "left").select(
        "site", "period",
        F.coalesce(F.col("capacity"), F.lit(0)).cast("bigint").alias("capacity"),
        F.coalesce(F.col("changeover"), F.lit(0.0)).cast("double").alias("changeover"),
        F.coalesce(F.col("min_batch"), F.lit(0)).cast("bigint").alias("min_batch"),
        F.coalesce(F.col("line_speed"), F.lit(0.0)).cast("double").alias("line_speed"))
    return out.withColumn("setup_loss", F.col("changeover") * F.col("line_speed"))


def supply_lanes(variants: DataFrame) -> DataFrame:
    """Distinct (site, customer, product) lanes of stock-holding variants."""
    return (variants.where(F.col("affiliate_type") == 1)
            .select("site", *STOCK_KEY).distinct())


def lane_lead_times(lead_times: DataFrame) -> DataFrame:
    """Lead time of each (site, customer): the valid row's days, and whole weeks rounded up."""
    first = first_by_row(lead_times, ("site", "customer_id"), "lead_days")
    return first.select("site", "customer_id", "lead_days",
                        F.ceil(F.col("lead_days") / 7).cast("int").alias("lead_weeks"))


def order_grid(variants: DataFrame, orders: DataFrame, horizon: Horizon) -> DataFrame:
    """Open orders per variant and week, zero-filled.

    An order line counts for the variant of its type; a line without a type
    counts for every variant of its site, customer and product.
    """
    lines = _in_horizon(orders, horizon)
    typed = (lines.where(F.col("affiliate_type").isNotNull())
             .groupBy(*VARIANT, "period").agg(F.sum("qty").alias("_typed")))
    untyped = (lines.where(F.col("affiliate_type").isNull())
               .groupBy("site", *STOCK_KEY, "period").agg(F.sum("qty").alias("_untyped")))
    grid = with_horizon(variants.select(*VARIANT).distinct(), horizon)
    return (grid.join(typed, [*VARIANT, "period"], "left")
            .join(untyped, ["site", *STOCK_KEY, "period"], "left")
            .select(*VARIANT, "period",
                    (F.coalesce(F.col("_typed"), F.lit(0))
                     + F.coalesce(F.col("_untyped"), F.lit(0))).cast("bigint").alias("demand")))


def unit_prices(variants: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue per unit of every (customer, type, product): its customer and product's valid price."""
    price = first_by_row(prices, STOCK_KEY, "price")
    return (variants.select("customer_id", "affiliate_type", "product_id").distinct()
            .join(price, list(STOCK_KEY), "left")
            .select("customer_id", "affiliate_type", "product_id",
                    F.col("price").cast("double").alias("price")))


def lines_by_site(lines: DataFrame) -> DataFrame:
    """Line ids of each site in input (row_id) order, one entry per line row.

    A site's list holds one entry per line and week, so it is bounded by the
    site's line rows.
    """
    ordered = F.sort_array(F.collect_list(F.struct("row_id", "line_id")))
    return (lines.groupBy("site").agg(ordered.alias("_rows"))
            .select("site", F.transform("_rows", lambda r: r["line_id"]).alias("line_ids")))


def pack_lines(lines: DataFrame) -> DataFrame:
    """Distinct packaging lines: process exactly ``PACK``."""
    return lines.where(F.col("process") == "PACK").select("line_id").distinct()


def index_sets(variants: DataFrame) -> DataFrame:
    """The model's index sets as (dimension, value): sites, stock customers, customers, products, types."""
    def pair(dim: str, value):
        return F.struct(F.lit(dim).alias("dimension"), value.cast("string").alias("value"))

    entries = F.array(
        pair("site", F.col("site")),
        F.when(F.col("affiliate_type") == 1, pair("stock_customer", F.col("customer_id"))),
        pair("customer", F.col("customer_id")),
        pair("product", F.col("product_id")),
        pair("type", F.col("affiliate_type")),
    )
    out = variants.select(F.explode(entries).alias("e")).select("e.dimension", "e.value")
    return out.where(F.col("dimension").isNotNull() & F.col("value").isNotNull()).distinct()
