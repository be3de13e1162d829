"""Solver output: parse raw ``var[i1,i2,...]`` values into plan tables.

Variables and their indices:
  x, y         site, customer_id, affiliate_type, product_id, period
               (units produced, batch set up)
  v, q, s, sl, z  customer_id, product_id, period
               (closing stock, backlog, stock service, backlog ratio, below-safety flag)
  d            site, customer_id, product_id (orders left unmet)
A run is one plan: (scenario, iteration).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.columns import PRICE_DECIMAL, VALUE_DECIMAL
from stockwise.operators.parameters import first_by_row
from stockwise.settings import Horizon

RUN = ("scenario", "iteration")
CELL = ("site", "customer_id", "affiliate_type", "product_id", "period")
VARIANT = CELL[:-1]
CELL_VARS = ("x", "y")
STOCK_VARS = ("v", "q", "s", "sl", "z")
INDEX_COLUMNS = ("site", "customer_id", "affiliate_type", "product_id", "period")
LAYOUT = {
    **{v: ("site", "customer_id", "affiliate_type", "product_id", "period") for v in CELL_VARS},
    **{v: ("customer_id", "product_id", "period") for v in STOCK_VARS},
    "d": ("site", "customer_id", "product_id"),
}
INTEGER_INDICES = ("affiliate_type", "period")


def ingest_solutions(raw: DataFrame) -> DataFrame:
    """Rows of (scenario, iteration, name, value) as (scenario, iteration, var, idx, value).

    ``var`` is the text before '['; ``idx`` the bracketed text split on ','
    (entries untrimmed).  Repeated rows are kept.
    """
    name = F.col("name")
    inner = F.regexp_extract(name, r"\[(.*)\]", 1)
    return raw.select(*RUN, F.substring_index(name, "[", 1).alias("var"),
                      F.split(inner, ",", -1).alias("idx"), "value")


def with_indices(long: DataFrame) -> DataFrame:
    """Add the named index columns of each row's variable (NULL where it has none)."""
    var, idx = F.col("var"), F.col("idx")
    out = long
    for column in INDEX_COLUMNS:
        expr = None
        for v, layout in LAYOUT.items():
            if column in layout:
                pos = layout.index(column)
                cond = var == v
                expr = F.when(cond, F.get(idx, pos)) if expr is None else expr.when(cond, F.get(idx, pos))
        if column in INTEGER_INDICES:
            expr = expr.try_cast("int")
        out = out.withColumn(column, expr)
    return out


def parse_group(long: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    """Rows of variables sharing one index layout, with that layout's named, typed indices.

    Filtering on the variable first and reading fixed positions keeps each
    index a plain array lookup instead of a choice over every variable.
    """
    layout = LAYOUT[variables[0]]
    assert all(LAYOUT[v] == layout for v in variables), variables
    idx = F.col("idx")
    named = [(F.get(idx, i).try_cast("int") if c in INTEGER_INDICES else F.get(idx, i)).alias(c)
             for i, c in enumerate(layout)]
    return long.where(F.col("var").isin(*variables)).select(*RUN, "var", *named, "value")


def select_variable(long: DataFrame, var: str = "x") -> DataFrame:
    """One variable's rows with named, typed indices (the x/y layout; absent ones NULL)."""
    if var not in LAYOUT:
        rows = with_indices(long.where(F.col("var") == var))
        return rows.select(*RUN, *INDEX_COLUMNS, "value")
    rows = parse_group(long, (var,))
    types = {c: ("int" if c in INTEGER_INDICES else "string") for c in INDEX_COLUMNS}
    return rows.select(*RUN, *[F.col(c) if c in LAYOUT[var] else F.lit(None).cast(types[c]).alias(c)
                               for c in INDEX_COLUMNS], "value")


def _cells(parsed: DataFrame) -> DataFrame:
    named = {"x": "qty", "y": "setup", "d": "unmet"}
    return (parsed.groupBy(*RUN, *CELL)
            .agg(*[F.max(F.when(F.col("var") == v, F.col("value"))).alias(c) for v, c in named.items()])
            .where(F.col("qty").isNotNull()))


def solution_wide(long: DataFrame) -> DataFrame:
    """One row per x cell with setup, stock, backlog, service and unmet orders beside it.

    Stock variables match type-1 cells on customer, product and week; unmet
    orders (d) match type-1 cells on site, customer and product in the run's
    first week only.  Values stay doubles; missing matches are NULL.
    """
    x = parse_group(long, ("x",)).where(F.col("value").isNotNull())
    # One row per run.  Unmet orders have no week of their own and join the cells of their run's first week.
    first = x.groupBy(*RUN).agg(F.min("period").alias("period"))
    unmet = (parse_group(long, ("d",)).dropna(subset=["site", "customer_id", "product_id"]).join(first, list(RUN))
             .select(*RUN, "var", "site", "customer_id", F.lit(1).alias("affiliate_type"), "product_id", "period", "value"))
    cells = _cells(parse_group(long, CELL_VARS).unionByName(unmet))

    def pick(v):
        return F.max(F.when(F.col("var") == v, F.col("value")))

    stock = (parse_group(long, STOCK_VARS)
             .groupBy(*RUN, "customer_id", "product_id", "period")
             .agg(pick("v").alias("on_hand"), pick("q").alias("backlog"),
                  pick("s").alias("stock_service"), pick("sl").alias("backlog_ratio"),
                  pick("z").alias("below_safety")))
    wide = cells.join(stock, [*RUN, "customer_id", "product_id", "period"], "left")
    type1 = F.col("affiliate_type") == 1
    return wide.select(
        *RUN, *CELL, "qty", "setup",
        *[F.when(type1, F.col(c)).alias(c) for c in
          ("on_hand", "backlog", "stock_service", "backlog_ratio", "below_safety")], "unmet")


def valid_prices(prices: DataFrame) -> DataFrame:
    """Price per (customer, product): the row with the lowest row_id."""
    return first_by_row(prices, ("customer_id", "product_id"), "price")


def run_totals(long: DataFrame, prices: DataFrame) -> DataFrame:
    """Exact decimal totals per run: sum of s, sum of sl, their difference, and revenue.

    Revenue is sum of x times the customer and product's price; rows without
    a price add nothing.  Repeated solver rows count each time.  Sums are
    decimals, so equal plans compare equal however rows are partitioned.
    One pass over the solver rows yields every run, including runs without
    s, sl or x values.
    """
    value = F.col("value").cast(VALUE_DECIMAL)
    zero = F.lit(0).cast(VALUE_DECIMAL)
    service = long.groupBy(*RUN).agg(
        F.coalesce(F.sum(F.when(F.col("var") == "s", value)), zero).alias("s_total"),
        F.coalesce(F.sum(F.when(F.col("var") == "sl", value)), zero).alias("backlog_total"))
    # Only x rows earn revenue, so only they meet the price table.
    priced = (parse_group(long, ("x",))
              .join(valid_prices(prices), ["customer_id", "product_id"], "left"))
    revenue = priced.groupBy(*RUN).agg(
        F.sum(value * F.col("price").cast(PRICE_DECIMAL)).alias("revenue"))
    totals = (service.join(revenue, list(RUN), "left")
              .withColumn("revenue", F.coalesce(F.col("revenue"), zero)))
    return (totals.select(*RUN, "s_total", "backlog_total", "revenue")
            .withColumn("service", F.col("s_total") - F.col("backlog_total")))


def solution_totals(long: DataFrame, prices: DataFrame) -> DataFrame:
    """Service (sum s - sum sl) and revenue of each stored plan, as doubles."""
    t = run_totals(long, prices)
    return t.select(*RUN, *[F.col(c).cast("double").alias(c)
                            for c in ("s_total", "backlog_total", "service", "revenue")])


def unmet_totals(long: DataFrame) -> DataFrame:
    """Sum of d values per run, as an exact decimal (0 when the run has none)."""
    d = F.when(F.col("var") == "d", F.col("value").cast(VALUE_DECIMAL))
    return long.groupBy(*RUN).agg(F.coalesce(F.sum(d), F.lit(0).cast(VALUE_DECIMAL)).alias("unmet"))


def plan_cells(long: DataFrame, horizon: Horizon) -> DataFrame:
    """The plan of each run: x values within the horizon rounded to whole units."""
    x = select_variable(long, "x").where(F.col("period").between(horizon.start, horizon.end))
    return (x.groupBy(*RUN, *CELL).agg(F.max("value").alias("value"))
            .select(*RUN, *CELL, F.round("value").cast("bigint").alias("qty")))


def opening_stock_column(horizon: Horizon) -> Column:
    """Opening stock in the horizon's first week, 0 in later ones."""
    return (F.when(F.col("period") == horizon.start, F.col("opening_stock")).otherwise(F.lit(0))
            .cast("bigint").alias("opening_stock"))


def output_by_variant(cells: DataFrame, ogrid: DataFrame) -> DataFrame:
    """Per run and variant with plan cells: output and orders over the horizon.

    With ``output_by_site`` this is what comparisons of plans need.  Both are
    grouped by fine keys, so that no run or scenario gathers its cells in one
    task, and are far smaller than the cells.
    """
    demand = ogrid.groupBy(*VARIANT).agg(F.sum("demand").cast("bigint").alias("demand"))
    return cells.groupBy(*RUN, *VARIANT).agg(F.sum("qty").alias("qty")).join(demand, list(VARIANT), "left")


def output_by_site(cells: DataFrame) -> DataFrame:
    """Per run, site, week and affiliate type: output."""
    return cells.groupBy(*RUN, "site", "period", "affiliate_type").agg(F.sum("qty").alias("qty"))


def scenario_enrich(wide: DataFrame, stock: DataFrame, fgrid: DataFrame, ogrid: DataFrame,
                    horizon: Horizon, scenario: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Plan cells with opening stock, safety stock, forecast and orders.

    Opening stock counts in the first week and is 0 in every later one.  For
    customer-product pairs that hold no stock it is NULL in the first week, and
    safety stock and forecast are NULL throughout; demand is 0 where no order
    exists.  ``scenario`` overrides the tag; further columns of ``wide`` can be kept.
    """
    # A variant's forecast goes beside its stock first, so that the cells meet both at once.
    weeks = fgrid.groupBy("customer_id", "product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "forecast"))).alias("_forecast"))
    held = stock.join(weeks, ["customer_id", "product_id"], "full")
    out = (wide.join(held, ["customer_id", "product_id"], "left").withColumn("forecast", F.try_element_at("_forecast", "period"))
           .join(ogrid, list(CELL), "left"))
    if scenario is not None:
        out = out.withColumn("scenario", F.lit(scenario))
    return out.select(
        *RUN, *CELL, "qty", *keep,
        opening_stock_column(horizon),
        F.col("safety_stock"),
        F.col("forecast").cast("bigint").alias("forecast"),
        F.coalesce(F.col("demand"), F.lit(0)).cast("bigint").alias("demand"))
