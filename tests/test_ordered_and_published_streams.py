"""Ordered files, closing hours and published messages across batches and restarts.

All log lines and messages are made up for the tests or come from the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from olapkit.functions.sql import register_sql_functions
from olapkit.operators.lookup import build_dictionary
from olapkit.plans import access_logs, sensors
from olapkit.sources.ordered_files import ordered_file_stream
from olapkit.sources.tables import read_table
from olapkit.streaming.closing import ClosingHours
from olapkit.streaming.publishing import ReadingPublisher, read_published
from olapkit.streaming.topics import topic_file_stream
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_streaming import fresh, land

LINE = '10.0.0.{} - - [02/Nov/2023:08:15:00 +0100] "GET /{} HTTP/1.1" 200 5 "-" "agent"'


def write(folder, name, lines):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as out:
        out.write("".join(lines))


def test_files_are_taken_once_in_name_order_across_restarts(spark):
    folder, root = fresh("ordered"), fresh("ordered-out")
    write(folder, "b/2.log", [LINE.format(i, "b") + "\r\n" for i in range(3)])
    write(folder, "a/9.log", [LINE.format(7, "a")])
    write(folder, "b/3.log", [])
    write(folder, "b/4.txt", ["of another kind"])
    write(folder, "b/_tmp.log", ["not finished"])
    job = access_logs.LogFolder(spark, root)
    job.run(ordered_file_stream(spark, folder, "*.log"))
    assert sorted(r["url"] for r in job.table().collect()) == ["/a", "/b", "/b", "/b"]
    write(folder, "a/1.log", [LINE.format(8, "before")])
    write(folder, "c.log", ["junk\n", "\n", LINE.format(9, "c") + "\n"])
    for _ in range(2):
        job.run(ordered_file_stream(spark, folder, "*.log"))
    log = [(r["file_name"], r["rows_processed"]) for r in job.ingest_log().orderBy("batch_id", "file_name").collect()]
    assert log == [("a/9.log", 1), ("b/2.log", 3), ("b/3.log", 0), ("c.log", 1)]
    assert sorted(r["url"] for r in job.table().collect()) == ["/a", "/b", "/b", "/b", "/c"]


def test_log_fields_come_from_one_lateral_call(spark):
    register_sql_functions(spark)
    rows = [(1, LINE.format(1, "x")), (2, "junk"), (3, None), (4, LINE.format(2, "y"))]
    spark.createDataFrame(rows, "id long, line string").createOrReplaceTempView("log_lines_of_test")
    found = spark.sql("SELECT id, f.* FROM log_lines_of_test AS l, LATERAL log_fields(l.line) AS f ORDER BY id").collect()
    assert [(r["id"], r["ip"], r["url"], r["status"], r["agent"]) for r in found] == [
        (1, "10.0.0.1", "/x", 200, "agent"), (4, "10.0.0.2", "/y", 200, "agent")]
    assert str(found[0]["date"]).endswith("07:15:00")


def in_time_order(spark, data_dir, parts=4):
    """Stored messages as files that land in the order of their time, with a redelivery at the end."""
    messages, folder = read_table(spark, data_dir, "reading_messages"), fresh("messages")
    times = messages.selectExpr(f"percentile(unix_micros(timestamp), array({', '.join(str(i / parts) for i in range(parts + 1))}))")
    edges = times.first()[0]
    for low, high in zip(edges, edges[1:]):
        at = F.unix_micros("timestamp")
        messages.where((at >= low) & ((at < high) | (high == edges[-1]))).coalesce(1).write.mode("append").parquet(folder)
    messages.where("offset % 50 = 0 and topic = 'readings'").coalesce(1).write.mode("append").parquet(folder)
    return topic_file_stream(spark, folder, "*.parquet", 1)


def test_hours_are_published_once_whatever_the_batches(spark, sf001):
    messages = in_time_order(spark, sf001)
    job = ClosingHours(spark, fresh("hours"))
    job.publish(messages)
    early = job.hours().count()
    job.set_aside(messages)
    job.set_aside(messages)
    job.finish(messages)
    hours = job.hours()
    assert 0 < early < hours.count()
    assert_same_rows(hours, sf001, sensors.CLOSED_HOURS_SQL)
    good = duckdb_rows(sf001, sensors.PUBLISHED_READINGS_SQL)[1]
    assert job.late_readings().count() + hours.agg(F.sum("readings")).first()[0] == len(good)


def test_every_reading_is_published_once_with_offsets_without_gaps(spark, sf001):
    messages = in_time_order(spark, sf001, 3)
    publisher = ReadingPublisher(spark, fresh("publish"), partitions=3)
    batches = []
    original = publisher.publish_batch

    def twice(batch, batch_id):
        original(batch, batch_id)
        original(batch, batch_id)
        batches.append(batch_id)

    publisher.publish_batch = twice
    publisher.run(messages)
    publisher.run(messages)
    assert len(batches) == 4
    found = read_published(publisher.outgoing(), sensors.PUBLISHED).cache()
    assert_same_rows(found.drop("out_partition", "out_offset"), sf001, sensors.PUBLISHED_READINGS_SQL)
    ends = found.groupBy("out_partition").agg(F.count("*"), F.count_distinct("out_offset"), F.max("out_offset") + 1).collect()
    assert len(ends) == 3 and all(r[1] == r[2] == r[3] for r in ends)
    assert found.groupBy("readings_id").agg(F.count_distinct("out_partition").alias("n")).where("n > 1").count() == 0


def test_the_last_row_of_a_repeated_key_wins(spark):
    rows = [(k, f"v{n}") for n in range(50) for k in range(20)]
    source = spark.createDataFrame(rows, "k long, v string").coalesce(3)
    assert {r["v"] for r in build_dictionary(source, "k", ["v"]).collect()} == {"v49"}
