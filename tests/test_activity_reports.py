"""Reports on the activity of nodes, clients, sensors and orders: against their SQL on the stored tables,
and on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from olapkit.operators.differences import diff_tables
from olapkit.operators.spans import active_spans
from olapkit.plans import access_logs, node_activity, orders, price_paid, sensors
from olapkit.plans import query_log_reports as qlr
from olapkit.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = {
    "sessions": (access_logs.run_access_sessions, access_logs.ACCESS_SESSIONS_SQL),
    "sensor gaps": (sensors.run_sensor_gaps, sensors.SENSOR_GAPS_SQL),
    "order history": (orders.run_order_history, orders.ORDER_HISTORY_SQL),
    "latency by table": (qlr.run_latency_trend_by_table, qlr.LATENCY_BY_TABLE_SQL),
    "peaks": (node_activity.run_peak_query_concurrency, node_activity.PEAK_CONCURRENCY_SQL),
    "before restarts": (node_activity.run_queries_before_restart, node_activity.QUERIES_BEFORE_RESTART_SQL),
    "failure origins": (node_activity.run_trace_failure_origin, node_activity.FAILURE_ORIGIN_SQL),
    "merge backlog": (node_activity.run_merge_backlog_by_partition, node_activity.MERGE_BACKLOG_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, request, name, folder):
    run, sql = CASES[name]
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(run(spark, data_dir), data_dir, sql)


def test_spans_run_over_midnight_and_end_after_the_pause(spark):
    start = dt.datetime(2026, 10, 1, 23, 0)
    minutes = [0, 30, 60, 90, 121, 121, 3000]
    rows = [("a", start + dt.timedelta(minutes=m)) for m in minutes] + [("a", None), (None, start)]
    spans = active_spans(spark.createDataFrame(rows, "k string, t timestamp"), ["k"], "t", dt.timedelta(minutes=30))
    length = F.timestamp_diff("MINUTE", "span_start", "span_end").alias("n")
    assert [r["n"] for r in spans.orderBy("span_start").select(length).collect()] == [90, 0, 0]


def test_differences_name_columns_and_swap_with_the_tables(spark):
    kind = "k int, a string, b int"
    one = spark.createDataFrame([(1, "x", None), (2, "x", 2), (3, None, 3), (None, "n", 1)], kind)
    two = spark.createDataFrame([(1, "x", None), (2, "X", None), (4, "y", 4), (None, "n", 1)], kind)
    found = {r["k"]: (r["difference"], r["changed_columns"]) for r in diff_tables(one, two, ["k"]).collect()}
    assert found == {2: ("changed", ["a", "b"]), 3: ("missing", []), 4: ("extra", [])}
    assert {r["k"]: r["difference"] for r in diff_tables(two, one, ["k"]).collect()} == {
        2: "changed", 3: "extra", 4: "missing"}
    assert diff_tables(one, one, ["k"]).count() == 0


def test_price_index_equals_a_fit_with_all_towns(spark, sf001):
    sales = price_paid.accepted_sales(read_table(spark, sf001, "price_paid_raw"))
    rows = (sales.where("price > 0").select(F.year("date").alias("year"), "type", "is_new", "duration", "town", "price")
            .toPandas())
    columns = [np.ones(len(rows))]
    for name in ("year", "type", "is_new", "duration", "town"):
        columns += [(rows[name] == v).to_numpy(float) for v in sorted(rows[name].unique())[1:]]
    effects = np.linalg.lstsq(np.stack(columns, 1), np.log(rows["price"].to_numpy(float)), rcond=None)[0]
    years = sorted(rows["year"].unique())
    expected = dict(zip(years, 100 * np.exp([0, *effects[1:len(years)]])))
    found = price_paid.property_price_index(sales).collect()
    assert {r["year"]: r["sales"] for r in found} == rows["year"].value_counts().to_dict()
    assert all(abs(r["price_index"] / expected[r["year"]] - 1) < 1e-6 for r in found)
    assert price_paid.property_price_index(sales.where("price < 0")).count() == 0
