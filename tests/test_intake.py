"""CSV deliveries and parameter refreshes; the files are made up for the tests."""

import datetime

import pytest

from stockwise.plans import jobs
from stockwise.sources.tables import PLANNING_TABLES, SCHEMAS, read_csv, scan_inputs

SHIPMENTS = '''mode,note,lead_days,delivered_at,customer_id,shipment_id\r
ROAD,x,1.5,2024-01-31 23:59:59.123456,007,1\r
"","a ""quoted"", note\r
over two lines",,2024-03-31 02:30:00,"  spaced ",2\r
,,-0.25,,Ünë\\,3\r
'''


def test_columns_are_found_by_name_and_text_is_kept(spark, tmp_path):
    (tmp_path / "s.csv").write_bytes(SHIPMENTS.encode())
    rows = read_csv(spark, str(tmp_path / "s.csv"), SCHEMAS["shipments"]).collect()
    assert [tuple(r) for r in rows] == [
        (1, "007", datetime.datetime(2024, 1, 31, 23, 59, 59, 123456), "ROAD", 1.5),
        (2, "  spaced ", datetime.datetime(2024, 3, 31, 2, 30), "", None),
        (3, "Ünë\\", None, None, -0.25)]


def test_missing_columns_other_headers_and_bad_values_are_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("shipment_id,mode\n1,SEA\n")
    with pytest.raises(ValueError, match="customer_id, delivered_at, lead_days"):
        jobs.import_csv_inputs(spark, {"shipments": str(tmp_path / "a.csv")}, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    both = tmp_path / "both"
    both.mkdir()
    (both / "1.csv").write_text("site,customer_id,lead_days,row_id\nA,1,2.0,1\n")
    (both / "2.csv").write_text("customer_id,site,lead_days,row_id\n1,A,2.0,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(both), SCHEMAS["lead_times"]).collect()
    (tmp_path / "b.csv").write_text("row_id,site,customer_id,lead_days\n1,A,1,soon\n")
    with pytest.raises(Exception, match="soon"):
        read_csv(spark, str(tmp_path / "b.csv"), SCHEMAS["lead_times"]).collect()


def test_refresh_lists_changes_once_and_updates_the_store(spark, roots, tmp_path):
    root, store = roots["sf0.001"], str(tmp_path / "store")
    inputs = scan_inputs(spark, root, PLANNING_TABLES)
    earlier = inputs | {"open_orders": inputs["open_orders"].where("period != 50"), "prices": inputs["prices"].withColumn(
        "price", inputs["prices"]["price"] + 1)}
    jobs.store_parameters(spark, earlier, {}, store)
    with pytest.warns(UserWarning, match="changed"):
        before = {tuple(r)[:7]: r.value for r in jobs.load_parameters(spark, root, out=store).collect()}
    changes = {tuple(r)[:7]: (r.old_value, r.new_value) for r in jobs.refresh_parameters(spark, root, out=store).collect()}
    after = {tuple(r)[:7]: r.value for r in jobs.load_parameters(spark, root, out=store).collect()}
    assert changes == {k: (before.get(k), after.get(k)) for k in before | after if before.get(k) != after.get(k)}
    assert {k[0] for k in changes} == {"order_grid", "unit_prices"}
    assert jobs.refresh_parameters(spark, root, out=store).isEmpty()
