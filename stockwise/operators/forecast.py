"""Forecast accuracy: align versioned forecasts with realised demand and score them.

The history holds every fiscal month restated in each monthly forecast
version.  ``diff`` is how many whole months the version precedes the month;
negative offsets are versions issued after the month, which carry actuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.columns import (VOLUME_DECIMAL, exact_mean, exact_sum, months_after_version,
                                         product_label, round_half_even, version_date)

SERIES_KEY = ("country", "customer_id", "product_id")
LEVEL_KEYS = {1: ("country", "customer_id"), 2: ("product_id",), 3: SERIES_KEY}
ACTUAL_OFFSETS = (-2, -1)
METRICS = ("mape", "bias", "mae", "r2")


def level_key(level: int) -> tuple[str, ...]:
    if level not in LEVEL_KEYS:
        raise ValueError(f"level must be 1, 2 or 3, not {level!r}")
    return LEVEL_KEYS[level]


def _with_all_keys(df: DataFrame, level: int) -> DataFrame:
    keep = set(level_key(level))
    for k in SERIES_KEY:
        if k not in keep:
            df = df.withColumn(k, F.lit(None).cast("string"))
    return df


def forecast_offsets(history: DataFrame, lo: int = -2, hi: int = 3) -> DataFrame:
    """History rows with ``version_date`` and the month offset ``diff`` in lo..hi.

    Rows whose version is not a valid yyyyMM month or whose fiscal date is
    missing are dropped; repeated rows are kept.
    """
    out = history.withColumn("diff", months_after_version("version", "fiscal_date"))
    return (out.where(F.col("diff").between(lo, hi))
               .select(*SERIES_KEY, "version", version_date("version").alias("version_date"),
                       "fiscal_date", "volume", "diff"))


def realised_demand(offsets: DataFrame) -> DataFrame:
    """Realised volume per series and month: the largest actuals restatement."""
    actual = F.col("diff").isin(*ACTUAL_OFFSETS)
    return (offsets.where(actual)
            .groupBy(*SERIES_KEY, "fiscal_date")
            .agg(F.max("volume").alias("realised")))


def forecast_vs_realised(offsets: DataFrame, level: int = 1, ahead: int = 1,
                         positive_only: bool = True) -> DataFrame:
    """Realised demand beside the forecast issued ``ahead`` months before, per level key and month.

    One aggregation per series and month yields both sides and whether each
    exists, so pairing needs no join; levels 1 and 2 add one more, smaller
    aggregation.  Months lacking either side are dropped (an inner pairing).
    """
    actual = F.col("diff").isin(*ACTUAL_OFFSETS)
    planned = F.col("diff") == F.lit(ahead)
    per_series = (offsets.where(actual | planned)
                  .groupBy(*SERIES_KEY, "fiscal_date")
                  .agg(F.max(F.when(actual, F.col("volume"))).alias("realised"),
                       F.bool_or(actual).alias("_has_actual"),
                       exact_sum(F.when(planned, F.col("volume")), VOLUME_DECIMAL).alias("forecast"),
                       F.bool_or(planned).alias("_has_forecast")))
    keys = level_key(level)
    if level == 3:
        paired = per_series
    else:
        paired = (per_series.groupBy(*keys, "fiscal_date")
                  .agg(exact_sum(F.when(F.col("_has_actual"), F.col("realised")),
                                 VOLUME_DECIMAL).alias("realised"),
                       F.bool_or("_has_actual").alias("_has_actual"),
                       F.sum("forecast").alias("forecast"),
                       F.bool_or("_has_forecast").alias("_has_forecast")))
    paired = paired.where(F.col("_has_actual") & F.col("_has_forecast"))
    if positive_only:
        paired = paired.where(F.col("realised") > 0)
    paired = _with_all_keys(paired, level)
    return paired.select(*SERIES_KEY, "fiscal_date",
                         F.col("realised").cast("double").alias("realised"),
                         F.coalesce(F.col("forecast").cast("double"), F.lit(0.0)).alias("forecast"))


def _metric_columns(y, f, extra: bool = False) -> list:
    """Aggregates of the accuracy metrics.

    Means of differences are exact decimal totals over the count, so a score
    on a rounding boundary rounds the same however the rows are partitioned.
    """
    n = F.count(F.lit(1))
    yd, fd = y.cast(VOLUME_DECIMAL), f.cast(VOLUME_DECIMAL)
    sse = F.sum((y - f) * (y - f))
    sst = F.var_pop(y) * F.count(y)
    constant = F.min(y) == F.max(y)  # exact, where a sum of squares may leave a trace
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - sse / sst))
    cols = [n.alias("n"),
            round_half_even(F.lit(100.0) * F.avg(F.abs(F.try_divide(y - f, y))), 2).alias("mape"),
            round_half_even(exact_mean(fd - yd, VOLUME_DECIMAL), 2).alias("bias"),
            round_half_even(exact_mean(F.abs(yd - fd), VOLUME_DECIMAL), 2).alias("mae"),
            round_half_even(r2, 2).alias("r2")]
    if extra:
        cols += [exact_mean(y, VOLUME_DECIMAL).alias("mean_realised"),
                 exact_mean(f, VOLUME_DECIMAL).alias("mean_forecast")]
    return cols


def forecast_accuracy(series: DataFrame, level: int = 1) -> DataFrame:
    """MAPE, signed bias (mean f - y), MAE and R^2 per level key, rounded half to even.

    R^2 is 1 - SSE/SST: NULL for fewer than two pairs, and for a constant
    realised series 1 if the forecast is exact, else 0.
    """
    keys = level_key(level)
    y, f = F.col("realised"), F.col("forecast")
    out = _with_all_keys(series.groupBy(*keys).agg(*_metric_columns(y, f)), level)
    return out.select(*SERIES_KEY, "n", *METRICS)


def accuracy_vs_volume(series: DataFrame) -> DataFrame:
    """Series metrics beside mean realised demand, mean forecast and their ratio."""
    y, f = F.col("realised"), F.col("forecast")
    out = series.groupBy(*SERIES_KEY).agg(*_metric_columns(y, f, extra=True))
    return out.select(*SERIES_KEY, *METRICS, "mean_realised", "mean_forecast",
                      F.try_divide(F.col("mean_forecast"), F.col("mean_realised")).alias("ratio"))


def _top_distinct(df: DataFrame, score: str, k: int, highest: bool) -> DataFrame:
    """The k most extreme distinct scores, each with its lowest series key."""
    tie = F.struct("customer_id", "product_id", "country")
    one_per_score = (df.where(F.col(score).isNotNull())
                     .groupBy(score).agg(F.min(tie).alias("_key")))
    order = F.col(score).desc() if highest else F.col(score).asc()
    top = one_per_score.orderBy(order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(order)).cast("int"))
    return ranked.select("rank", "_key.country", "_key.customer_id", "_key.product_id", score)


def accuracy_extremes(metrics: DataFrame, k: int = 6, worst: bool = True) -> DataFrame:
    """Series with the highest (or lowest) MAPE, one per distinct rounded score."""
    return _top_distinct(metrics, "mape", k, highest=worst)


def volume_extremes(series: DataFrame, metrics: DataFrame, k: int = 6,
                    largest: bool = True) -> DataFrame:
    """Series with the largest (or smallest) total realised demand, with their metrics."""
    totals = series.groupBy(*SERIES_KEY).agg(
        exact_sum("realised", VOLUME_DECIMAL).cast("double").alias("total"))
    top = _top_distinct(totals, "total", k, highest=largest)
    return (top.join(metrics.select(*SERIES_KEY, *METRICS), list(SERIES_KEY), "left")
               .select("rank", *SERIES_KEY, "total", *METRICS))


def selected_series(series: DataFrame, picks: DataFrame) -> DataFrame:
    """Dated realised and forecast values of picked series, labelled for display.

    ``picks`` holds a few series (a top-k), so it is broadcast.
    """
    label = F.concat(F.col("country"), F.lit("  -  "), product_label("product_id"))
    chosen = F.broadcast(picks.select(*SERIES_KEY, "mape"))
    return (series.join(chosen, list(SERIES_KEY))
            .select(*SERIES_KEY, "fiscal_date", "realised", "forecast", "mape",
                    label.alias("label")))


def _autocorrelations(series: DataFrame, max_lag: int) -> DataFrame:
    """Autocorrelation r_k of each series for k = 0 .. min(max_lag, n - 1), with n and the square sum.

    Realised values are ordered by month within a series; lags count rows.
    One window pass per series computes deviations from the mean and their
    products with the values k rows later (``lead``), so each lag costs one
    column rather than a join; an aggregate then sums them per series.  r
    is NULL for a constant series.
    """
    part = Window.partitionBy(*SERIES_KEY)
    ordered = part.orderBy("fiscal_date")
    dev = F.col("realised") - F.avg("realised").over(part)
    rows = series.select(*SERIES_KEY, "fiscal_date", "realised", dev.alias("_dev"))
    products = [(F.col("_dev") * F.lead("_dev", k).over(ordered)).alias(f"_p{k}")
                for k in range(max_lag + 1)]
    rows = rows.select(*SERIES_KEY, "realised", *products)
    constant = F.min("realised") == F.max("realised")  # exact, where deviations may leave a trace
    squares = F.when(constant, F.lit(0.0)).otherwise(F.sum("_p0")).alias("_c0")
    sums = rows.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n"), squares,
                                         *[F.sum(f"_p{k}").alias(f"_c{k}") for k in range(1, max_lag + 1)])
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_c{k}").alias("cov"))
                     for k in range(max_lag + 1)])
    out = sums.select(*SERIES_KEY, "n", F.col("_c0").alias("_ss"), F.explode(lags).alias("_l"))
    out = out.where(F.col("_l.lag") <= F.col("n") - 1)
    r = F.when(F.col("_ss") != 0, F.col("_l.cov") / F.col("_ss"))
    return out.select(*SERIES_KEY, "n", "_ss", F.col("_l.lag").cast("int").alias("lag"), r.alias("acf"))


def demand_acf(series: DataFrame, max_lag: int = 12) -> DataFrame:
    """Autocorrelation of each series' realised demand by lag, with its 95% band.

    Lags count rows, so months missing from a series close up.  The band is
    1.96 * sqrt((1 + 2 * sum of r_j^2 for 0 < j < k) / n), and 0 at lag 0;
    a constant series has NULL autocorrelations and bands beyond lag 1.
    """
    r = _autocorrelations(series, max_lag)
    before = (Window.partitionBy(*SERIES_KEY).orderBy("lag")
              .rowsBetween(Window.unboundedPreceding, -1))
    squares = F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("acf") * F.col("acf"))).over(before),
                         F.lit(0.0))
    band = (F.when(F.col("lag") == 0, F.lit(0.0))
            .when((F.col("_ss") == 0) & (F.col("lag") >= 2), F.lit(None).cast("double"))
            .otherwise(F.lit(1.96) * F.sqrt((F.lit(1.0) + F.lit(2.0) * squares) / F.col("n"))))
    return r.select(*SERIES_KEY, "lag", "acf", band.alias("band"))


def demand_pacf(series: DataFrame, max_lag: int = 12) -> DataFrame:
    """Partial autocorrelation by the Durbin-Levinson recursion on the ACF.

    Lags run to min(max_lag, largest k below n / 2); the band is
    1.96 / sqrt(n); a constant series gives NULL.  The recursion runs on
    each series' array of at most ``max_lag + 1`` autocorrelations.
    """
    r = _autocorrelations(series, max_lag)
    g = r.groupBy(*SERIES_KEY).agg(
        F.first("n").alias("n"), F.first("_ss").alias("_ss"),
        F.transform(F.sort_array(F.collect_list(F.struct("lag", "acf"))), lambda x: x["acf"]).alias("_r"))
    g = g.withColumn("_K", F.least(F.lit(max_lag), F.floor((F.col("n") - 1) / 2).cast("int")))

    def step(acc, k):
        prev = acc["phi"]
        num = F.get("_r", k) - F.aggregate(
            F.transform(prev, lambda p, i: p * F.get("_r", k - 1 - i)), F.lit(0.0),
            lambda a, x: a + x)
        den = F.lit(1.0) - F.aggregate(
            F.transform(prev, lambda p, i: p * F.get("_r", i + 1)), F.lit(0.0),
            lambda a, x: a + x)
        pkk = F.try_divide(num, den)
        phi = F.concat(F.transform(prev, lambda p, i: p - pkk * F.get(prev, k - 2 - i)),
                       F.array(pkk))
        return F.struct(phi.alias("phi"), F.concat(acc["out"], F.array(pkk)).alias("out"))

    start = F.struct(F.array().cast("array<double>").alias("phi"),
                     F.array(F.lit(1.0)).alias("out"))
    lags = F.filter(F.sequence(F.lit(1), F.greatest(F.col("_K"), F.lit(1))),
                    lambda k: k <= F.col("_K"))
    pacf = F.aggregate(lags, start, step)["out"]
    nulls = F.transform(F.sequence(F.lit(0), F.col("_K")), lambda k: F.lit(None).cast("double"))
    g = g.withColumn("_p", F.when(F.col("_ss") != 0, pacf).otherwise(nulls))
    out = g.select(*SERIES_KEY, "n", F.posexplode("_p").alias("lag", "pacf"))
    return out.select(*SERIES_KEY, F.col("lag").cast("int").alias("lag"), "pacf",
                      (F.lit(1.96) / F.sqrt(F.col("n").cast("double"))).alias("band"))


def product_labels(variants: DataFrame) -> DataFrame:
    """Display labels of each distinct product id: all tokens from the third, and tokens 3 to 5."""
    return (variants.select("product_id").distinct()
            .select("product_id", product_label("product_id").alias("label"),
                    product_label("product_id", 3).alias("short_label")))
