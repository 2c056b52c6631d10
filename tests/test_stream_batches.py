"""Streams of stored tables: the number of batches follows the bytes, the results don't follow the batches."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from olapkit.plans import  sensors, streams
from olapkit.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_streaming import fresh, land


def batches(stream) -> list[int]:
    """Rows of each micro-batch."""
    sizes = []
    (stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
     .option("checkpointLocation", fresh("batches")).trigger(availableNow=True).start().awaitTermination())
    return sizes


@pytest.mark.parametrize("name", ["query_log", "order_changes", "hourly_views", "access_lines", "reading_messages"])
def test_small_files_share_a_batch_bounded_by_bytes(spark, sf0001, monkeypatch, name):
    rows, folder = read_table(spark, sf0001, name), fresh("files")
    land(rows, f"{folder}/{name}.parquet", 6, rows.columns[1])
    read = sensors.sensor_stream if name == "reading_messages" else lambda *a: streams.table_stream(*a, name)
    whole = batches(read(spark, folder))
    assert len(whole) == 1
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    split = batches(read(spark, folder))
    assert len(split) > 1 and sum(split) == sum(whole)


def test_hours_are_whole_when_later_files_come_first(spark, sf001, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    messages, folder = read_table(spark, sf001, "reading_messages"), fresh("reversed")
    for low, high in ((9, 32), (5, 9), (1, 5)):
        (messages.where(F.dayofmonth("timestamp").between(low, high - 1)).coalesce(1)
         .write.mode("append").parquet(f"{folder}/reading_messages.parquet"))
    assert_same_rows(sensors.run_close_sensor_hours(spark, folder), sf001, sensors.CLOSED_HOURS_SQL)


def test_stream_reads_only_the_columns_it_counts(spark, sf0001, capsys):
    query = streams.error_counts(spark, fresh("columns")).start(streams.table_stream(spark, sf0001, "query_log"))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "exception_code" in plan and "ProfileEvents" not in plan
