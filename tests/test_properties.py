"""Results checked against brute-force definitions and invariants."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.functions.stats import box_statistics, running_total
from stockwise.operators import forecast as fc
from stockwise.plans import queries
from tests.test_examples import _series

ALL = [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
       and getattr(getattr(queries, n), "__module__", "") == queries.__name__
       and n != "validation_results"]


def _pacf_bruteforce(y, lags):
    y = np.asarray(y, dtype=float)
    d = y - y.mean()
    r = [float(np.sum(d[: len(d) - k] * d[k:]) / np.sum(d * d)) for k in range(lags + 1)]
    out = [1.0]
    for k in range(1, lags + 1):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(float(np.linalg.solve(toeplitz, np.array(r[1:k + 1]))[-1]))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pacf_matches_yule_walker(spark, seed):
    values = np.random.default_rng(seed).normal(100, 20, size=30).round(2)
    got = [r.pacf for r in fc.demand_pacf(_series(spark, values), 12).orderBy("lag").collect()]
    assert got == pytest.approx(_pacf_bruteforce(values, 12), abs=1e-9)


def test_constant_series_has_no_correlation(spark):
    s = _series(spark, [5, 5, 5, 5, 5, 5])
    assert all(r.acf is None for r in fc.demand_acf(s, 3).collect())
    assert all(r.pacf is None for r in fc.demand_pacf(s, 3).collect())


def test_box_statistics_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(10, 2, 200).round(1), [60.0, 70.0, -30.0]])
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    b = box_statistics(df, ["g"], "v").collect()[0]
    q1, q2, q3 = np.percentile(values, [25, 50, 75])
    assert (b.q1, b.median, b.q3) == pytest.approx((q1, q2, q3))
    iqr = q3 - q1
    inside = values[(values >= q1 - 1.5 * iqr) & (values <= q3 + 1.5 * iqr)]
    assert (b.whisker_low, b.whisker_high) == (inside.min(), inside.max())
    assert b.outliers == len(values) - len(inside)


def test_results_do_not_depend_on_partitioning(spark, roots):
    root = roots["sf0.001"]
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(queries.forecast_accuracy(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    eight = sorted(queries.forecast_accuracy(spark, root).collect())
    assert one == eight


def test_no_python_in_plans(spark, roots):
    for name in ALL:
        plan = getattr(queries, name)(spark, roots["odd"])._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_filters_reach_the_scan(spark, roots):
    plan = queries.forecast_grid(spark, roots["odd"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(period), GreaterThanOrEqual(period,46), LessThanOrEqual(period,52)" in plan


@pytest.mark.parametrize("descending", [False, True])
def test_running_total_splits_a_hot_group_exactly(spark, descending):
    # One group holds most rows, with repeated order values broken by an id,
    # and costs with fractions; a few small groups sit beside it.
    rng = np.random.default_rng(7)
    rows = [("hot", int(rng.integers(0, 5)), f"v{i:04d}", float(rng.integers(1, 40)) + 0.25)
            for i in range(400)]
    rows += [(f"g{k}", k, f"w{k}", 1.5) for k in range(5)]
    df = spark.createDataFrame(rows, "grp string, lot int, id string, cost double")
    order = [F.col("lot").desc() if descending else F.col("lot"), F.col("id")]
    out = running_total(df, ["grp"], order, F.col("cost"), chunks=5)
    got = {(r["grp"], r["id"]): float(r["_run"]) for r in out.collect()}
    expected = {}
    for grp in {r[0] for r in rows}:
        total = 0.0
        key = (lambda r: (-r[1], r[2])) if descending else (lambda r: (r[1], r[2]))
        for _, lot, ident, cost in sorted((r for r in rows if r[0] == grp), key=key):
            total += cost
            expected[(grp, ident)] = total
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)
    slices = (df.repartitionByRange(5, F.col("grp"), *order).where(F.col("grp") == "hot")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert slices > 1


def test_month_offsets_match_date_parsing(spark):
    import datetime as dt

    from stockwise.functions.columns import months_after_version, version_date
    # Valid months, a month 13, a month 0, too few and too many digits.
    versions = [202201, 202212, 202306, 202513, 202400, 99912, 1000001, 100001, 999912]
    dates = [dt.date(2021, 11, 1), dt.date(2022, 1, 1), dt.date(2022, 1, 15), dt.date(2022, 3, 31),
             dt.date(2023, 5, 2), dt.date(2023, 6, 30), dt.date(2024, 2, 29), None]
    df = spark.createDataFrame([(v, d) for v in versions for d in dates], "version int, fiscal_date date")
    parsed = F.try_to_date(F.col("version").cast("string"), "yyyyMM")
    expected = F.months_between(F.col("fiscal_date"), parsed).cast("int")
    rows = df.select(months_after_version("version", "fiscal_date").alias("got"), expected.alias("want"),
                     version_date("version").alias("vd"), parsed.alias("pd")).collect()
    assert all(r["got"] == r["want"] for r in rows)
    assert all(r["vd"] == r["pd"] for r in rows)
