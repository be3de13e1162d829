"""Small hand-made inputs whose results are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockwise.functions.stats import box_statistics
from stockwise.operators import forecast as fc
from stockwise.operators import parameters as pm
from stockwise.operators import pareto as pa
from stockwise.settings import Horizon

H = Horizon(start=46, weeks=7, tail=3)
WEEKS = list(range(46, 53))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:1] or df.columns).collect()]


@pytest.fixture
def w1(spark):
    forecast = [10, 15, 20, 10, 0, 10, 10]
    qty = [0, 40, 0, 0, 25, 0, 30]
    orders = [20, 20, 20, 20, 10, 10, 10]
    plan = spark.createDataFrame(
        [("w1", 1, "S", "C", 1, "P", t, q) for t, q in zip(WEEKS, qty)],
        "scenario string, iteration int, site string, customer_id string, affiliate_type int, "
        "product_id string, period int, qty bigint")
    leads = pm.lane_lead_times(spark.createDataFrame([(1, "S", "C", 10.0)],
                                                     "row_id bigint, site string, customer_id string, lead_days double"))
    stock = spark.createDataFrame([("C", "P", 30, 20.0)],
                                  "customer_id string, product_id string, opening_stock bigint, safety_stock double")
    fgrid = spark.createDataFrame([("C", "P", t, f) for t, f in zip(WEEKS, forecast)],
                                  "customer_id string, product_id string, period int, forecast bigint")
    lanes = spark.createDataFrame([("S", "C", "P")], "site string, customer_id string, product_id string")
    ogrid = spark.createDataFrame([("S", "C", 1, "P", t, d) for t, d in zip(WEEKS, orders)],
                                  "site string, customer_id string, affiliate_type int, product_id string, "
                                  "period int, demand bigint")
    prices = spark.createDataFrame([("C", 1, "P", 2.0)],
                                   "customer_id string, affiliate_type int, product_id string, price double")
    return plan, leads, stock, fgrid, lanes, ogrid, prices


@pytest.mark.parametrize("anchor,expected", [
    (20.0, [20, 19.5, 19, 18.5, 18, 17.5]), (3.25, [3.25]), (5.0, [])])
def test_threshold_example(spark, anchor, expected):
    totals = spark.createDataFrame([("w4", 1, anchor)], "scenario string, iteration int, service double")
    got = pa.epsilon_thresholds(totals).orderBy("iteration").collect()
    assert [r.iteration for r in got] == list(range(2, 2 + len(expected)))
    assert [float(r.threshold_exact) for r in got] == expected


@pytest.mark.parametrize("points,ties,front_only,classes,distances", [
    ([(10, 100), (10, 150), (9, 190), (8, 200), (8, 180)], "drop", False,
     [1, 0, 2, 0, 1], [1, 1, 0.7, 1, 1]),
    ([(10, 100), (10, 150), (9, 190), (8, 200), (8, 180)], "keep_one", True,
     [1, 0, 2, 0, 1], [1, 1, 0.7, 1, 1]),
    ([(10, 100), (10, 150), (9, 190), (9, 190), (8, 200)], "drop", False,
     [2, 0, 1, 1, 0], [1, 1, 1, 1, 1]),
    ([(10, 100), (10, 150), (9, 190), (9, 190), (8, 200)], "keep_one", True,
     [1, 0, 2, 1, 0], [1, 1, 0.7, 1, 1]),
])
def test_pareto_example(spark, points, ties, front_only, classes, distances):
    totals = spark.createDataFrame(
        [("w5", i + 1, s, 0, s, r) for i, (s, r) in enumerate(points)],
        "scenario string, iteration int, s_total int, backlog_total int, service int, revenue int")
    totals = totals.select("scenario", "iteration", *[F.col(c).cast("decimal(20,4)").alias(c)
                                                      for c in ("s_total", "backlog_total", "service", "revenue")])
    ranked = pa.rank_iterations(totals, ties=ties, front_only=front_only).orderBy("iteration").collect()
    assert [r.pareto_class for r in ranked] == classes
    assert [r.distance for r in ranked] == pytest.approx(distances)


def test_forecast_example(spark):
    history = spark.createDataFrame(
        [("K", "C", "P", 202205, dt.date(2022, 3, 1), 1.0), ("K", "C", "P", 202205, dt.date(2022, 3, 15), 1.0),
         ("K", "C", "P", 202205, dt.date(2022, 6, 1), 1.0)],
        "country string, customer_id string, product_id string, version int, fiscal_date date, volume double")
    assert sorted(r.diff for r in fc.forecast_offsets(history).collect()) == [-2, -1, 1]
    series = spark.createDataFrame(
        [("K", "C", "P", dt.date(2022, m, 1), y, f) for m, y, f in
         ((1, 100.0, 110.0), (2, 200.0, 190.0), (3, 300.0, 330.0), (4, 400.0, 360.0))],
        "country string, customer_id string, product_id string, fiscal_date date, realised double, forecast double")
    m = fc.forecast_accuracy(series, level=3).collect()[0]
    assert (m.n, m.mape, m.bias, m.mae, m.r2) == (4, 8.75, -2.5, 22.5, 0.95)


def _series(spark, values):
    return spark.createDataFrame(
        [("K", "C", "P", dt.date(2020 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)],
        "country string, customer_id string, product_id string, fiscal_date date, realised double")


def test_autocorrelation_example(spark):
    s = _series(spark, range(1, 9))
    acf = [r.acf for r in fc.demand_acf(s, 3).orderBy("lag").collect()]
    assert acf == pytest.approx([1, 0.625, 0.273810, -0.029762], abs=1e-6)
    pacf = [r.pacf for r in fc.demand_pacf(s, 3).orderBy("lag").collect()]
    assert pacf == pytest.approx([1, 0.625, -0.191697, -0.194022], abs=1e-6)


def test_box_statistics_example(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [*range(1, 10), 100]], "g string, v double")
    b = box_statistics(df, ["g"], "v").collect()[0]
    assert (b.n, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high, b.outliers) == (10, 3.25, 5.5, 7.75, 1, 9, 1)
