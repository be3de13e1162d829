"""Stored scenarios under awkward names, constant series, and map points."""

import datetime

import pytest
from pyspark.sql import functions as F

from stockwise.operators import forecast as fc
from stockwise.operators import profile as pr
from stockwise.plans import jobs, queries


def test_imported_and_planned_stores_are_read_and_compared_together(spark, roots, tmp_path):
    root, stores = roots["sf0.001"], [str(tmp_path / "in"), str(tmp_path / "out")]
    jobs.import_solutions(spark, root, store=stores[0])
    jobs.plan_scenario(spark, root, "planned", store=stores[1])
    with pytest.raises(ValueError, match="capacity factor 1.0"):
        jobs.plan_scenario(spark, root, "planned", capacity_factor=0.3, store=stores[1])
    rows = jobs.compare_scenarios(spark, root, stores).collect()
    assert {r.scenario for r in rows} == {"base", "tight", "loose", "planned"}
    assert all(r.fill_score is not None for r in rows)


@pytest.mark.parametrize("value", [0.1, 7.7])
@pytest.mark.parametrize("months", [10, 33])
def test_constant_series(spark, value, months):
    days = [datetime.date(2020 + i // 12, 1 + i % 12, 1) for i in range(months)]
    series = spark.createDataFrame([("c", "k", "p", d, value, value + 1) for d in days],
                                   "country string, customer_id string, product_id string, fiscal_date date, "
                                   "realised double, forecast double").repartition(3)
    assert fc.forecast_accuracy(series, 3).first().r2 == 0.0
    assert fc.demand_acf(series).where("acf is not null").isEmpty()
    assert fc.demand_pacf(series).where("pacf is not null").isEmpty()


def test_forecasts_four_months_ahead_are_found(spark, roots):
    assert not queries.forecast_vs_realised(spark, roots["sf0.001"], ahead=4).isEmpty()


def test_map_keeps_affiliates_listed_under_both_types(spark):
    customers = spark.createDataFrame([("1", "A", "r", 0, None), ("1", "A", "r", 1, None), ("2", "B", "r", 1, None),
                                       ("3", "A", "r", 0, None)],
                                      "customer_id string, country string, region string, affiliate_type int, country_group string")
    forecast = spark.createDataFrame([("1", 2025, 5), ("2", 2025, 7)], "customer_id string, fiscal_year int, volume bigint")
    places = spark.createDataFrame([("A", 10.0, -5.0), ("B", 20.0, 15.0)], "country string, latitude double, longitude double")
    rows = pr.customer_map_points(customers, forecast, places).orderBy("customer_id").collect()
    assert [r.customer_id for r in rows] == ["1", "2"]
    assert (rows[0].min_latitude, rows[0].max_latitude, rows[0].min_longitude, rows[0].max_longitude) == (10, 20, -5, 15)


def test_parameters_come_back_from_their_horizon(spark, roots, tmp_path):
    root = roots["sf0.001"]
    loaded = jobs.load_parameters(spark, root, out=str(tmp_path))
    demand = loaded.where("table_name = 'order_grid'").agg(F.sum("value")).first()[0]
    assert demand == queries.order_grid(spark, root).agg(F.sum("demand")).first()[0]
    assert loaded.select("table_name").distinct().count() == len(jobs.MEASURES)
