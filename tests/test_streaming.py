"""Streams: results independent of batch boundaries, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from olapkit.plans import streams
from olapkit.plans.sensors import good_readings, replay_sensor_topic, sensor_stream
from olapkit.sources import schemas
from olapkit.sources.tables import read_table
from olapkit.streaming.topics import SensorIngest, TopicRouter, topic_file_stream
from olapkit.operators.merge import cdc_apply


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"olapkit-{prefix}-")


def land(df, folder: str, parts: int, order_col: str) -> None:
    """Writes ``df`` as ``parts`` files, one per range of ``order_col``."""
    df.repartitionByRange(parts, order_col).write.mode("append").parquet(folder)


UTC = dt.timezone.utc


def sensor_messages(spark):
    # Made-up sensor messages for the test, including bad ones and a redelivery.
    values = [b'41,"2023-11-02 08:15:00",3.75', b'7,"2023-11-02 08:15:30",-0.5',
              b'19,"2023-11-02 09:00:00",120', b'4,"yesterday",12.3',
              b'52,"2023-11-30 23:59:59",0', b'8, "2023-12-01 00:00:00", 17.25',
              b'7,"2023-02-29 00:00:00",1.0', b'8,"2023-11-02 08:15:00",1000.0',
              b'9,"2023-11-02 08:15:00",1,5', b'', None, b'\xff\xfe', b'x1,"2023-11-02 08:15:00",1',
              b'9,"2023-11-02 08:15:00",6.5\n']
    rows = [("readings", 0, i, dt.datetime(2023, 12, 2, tzinfo=UTC), None, v)
            for i, v in enumerate(values)]
    rows.append(rows[2])
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


def test_sensor_ingest_golden_rows_and_dead_letters(spark):
    folder = fresh("sensor-in")
    land(sensor_messages(spark), folder, 4, "offset")
    job = SensorIngest(spark, fresh("sensor"))
    job.start(topic_file_stream(spark, folder, "*.parquet", 1)).awaitTermination()
    got = {r["readings_id"]: r["date"] for r in job.readings().collect()}
    assert sorted(got) == [7, 8, 19, 41, 52]
    assert got[8] == dt.date(2023, 12, 1)
    dead = job.dead_letters().collect()
    assert sorted(d["offset"] for d in dead) == [3, 6, 7, 8, 9, 10, 11, 12, 13]
    assert all(d["error"] for d in dead)


def test_sensor_ingest_is_independent_of_batches_and_restarts(spark, sf0001):
    messages = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(
        os.path.join(sf0001, "reading_messages.parquet"))
    folder = fresh("sensor-split")
    land(messages, folder, 5, "timestamp")
    job = SensorIngest(spark, fresh("sensor-split-out"))
    stream = topic_file_stream(spark, folder, "*.parquet", 2)
    job.start(stream).awaitTermination()
    # A second start on the same checkpoint finds nothing new.
    job.start(topic_file_stream(spark, folder, "*.parquet", 2)).awaitTermination()
    expected = good_readings(messages).collect()
    assert sorted(job.readings().select("readings_id", "time", "temperature").collect()) == \
        sorted(expected)
    distinct = messages.where(F.col("topic").isin("readings", "readings_lab")) \
        .dropDuplicates(["topic", "partition", "offset"]).count()
    assert job.readings().count() + job.dead_letters().count() == distinct

    # Replay after a partial run rebuilds the same tables.
    job.replay(topic_file_stream(spark, folder, "*.parquet", 1)).awaitTermination()
    assert sorted(job.readings().select("readings_id", "time", "temperature").collect()) == \
        sorted(expected)
    assert job.readings().count() + job.dead_letters().count() == distinct


def test_replay_reads_small_files_in_one_batch(spark, sf0001):
    messages, folder = read_table(spark, sf0001, "reading_messages"), fresh("replay")
    land(messages, f"{folder}/reading_messages.parquet", 5, "offset")
    job = SensorIngest(spark, fresh("replay-out"))
    job.start(sensor_stream(spark, folder).where("offset < 20")).awaitTermination()
    rebuilt = replay_sensor_topic(spark, job, sensor_stream(spark, folder))
    assert [p["batchId"] for p in job.query.recentProgress if p["numInputRows"]] == [0]
    assert sorted(rebuilt.drop("date").collect()) == sorted(good_readings(messages).collect())


def test_router_keeps_topics_apart_and_drops_redeliveries(spark):
    rows = [(t, p, o, dt.datetime(2024, 1, 1, tzinfo=UTC), None, f"{t}-{o}".encode())
            for t in ("readings", "readings_lab", "other") for p in (0, 1) for o in range(30)]
    rows += rows[:5]
    folder = fresh("route-in")
    land(spark.createDataFrame(rows, schemas.TOPIC_MESSAGES), folder, 3, "offset")
    router = TopicRouter(spark, fresh("route"), "readings.*", max_per_task=7)
    router.start(topic_file_stream(spark, folder, "*.parquet", 1)).awaitTermination()
    out = router.read_all()
    assert out.count() == 120
    assert {r[0] for r in out.select("table_name").distinct().collect()} == {
        "readings", "readings_lab"}
    assert router.table("readings").where(~F.col("value").startswith(F.lit(b"readings-"))) \
        .count() == 0


VIEWS = [("shop.test", dt.datetime(2021, 3, 9, 7, tzinfo=UTC), 4),
         ("shop.test", dt.datetime(2021, 5, 20, tzinfo=UTC), 10),
         ("shop.test", dt.datetime(2021, 5, 2, tzinfo=UTC), 5),
         ("shop.test", dt.datetime(2022, 1, 15, tzinfo=UTC), 8),
         ("Shop.test ", dt.datetime(2022, 1, 15, tzinfo=UTC), 7),
         ("shop.test", dt.datetime(2021, 5, 2, tzinfo=UTC), 5)]


def test_view_cascade_golden_and_batch_split(spark):
    folder = fresh("views-in")
    for row in VIEWS:
        spark.createDataFrame([row], schemas.HOURLY_VIEWS).write.mode("append").parquet(folder)
    cascade = streams.views_cascade(spark, fresh("views"))
    src = (spark.readStream.schema(schemas.HOURLY_VIEWS).option("maxFilesPerTrigger", 2)
           .parquet(folder))
    cascade.start(src).awaitTermination()
    yearly = sorted(tuple(r) for r in cascade.read("yearly").collect())
    assert yearly == [("Shop.test ", 2022, 7), ("shop.test", 2021, 24), ("shop.test", 2022, 8)]
    monthly = sorted(tuple(r) for r in cascade.read("monthly").collect())
    assert monthly == [("Shop.test ", dt.date(2022, 1, 1), 7),
                       ("shop.test", dt.date(2021, 3, 1), 4),
                       ("shop.test", dt.date(2021, 5, 1), 20),
                       ("shop.test", dt.date(2022, 1, 1), 8)]


def test_rerunning_a_batch_replaces_its_partials(spark):
    cascade = streams.views_cascade(spark, fresh("views-rerun"))
    first = spark.createDataFrame(VIEWS[:3], schemas.HOURLY_VIEWS)
    second = spark.createDataFrame(VIEWS[3:], schemas.HOURLY_VIEWS)
    cascade.apply_batch(first, 0)
    cascade.apply_batch(second, 1)
    cascade.apply_batch(second, 1)
    assert sorted(tuple(r) for r in cascade.read("yearly").collect()) == [
        ("Shop.test ", 2022, 7), ("shop.test", 2021, 24), ("shop.test", 2022, 8)]


def test_query_log_counters_count_copies_once_across_batches(spark, sf0001):
    log = spark.read.schema(schemas.QUERY_LOG).parquet(os.path.join(sf0001, "query_log.parquet"))
    doubled = log.unionByName(log.limit(200))
    folder = fresh("qlog-in")
    land(doubled, folder, 4, "event_time_microseconds")
    job = streams.error_counts(spark, fresh("errors"))
    src = spark.readStream.schema(schemas.QUERY_LOG).option("maxFilesPerTrigger", 1).parquet(folder)
    job.start(src).awaitTermination()
    expected = (log.where(F.col("exception") != "").dropDuplicates(["query_id", "type"])
                .groupBy(F.date_trunc("hour", "event_time").alias("hour"), "exception_code")
                .agg(F.count(F.lit(1)).alias("error_count")))
    assert sorted(job.read("hourly_errors").collect()) == sorted(expected.collect())


def test_cdc_mirror_equals_batch_apply(spark, sf0001):
    changes = spark.read.schema(schemas.ORDER_CHANGES).parquet(
        os.path.join(sf0001, "order_changes.parquet"))
    folder = fresh("cdc-in")
    land(changes.unionByName(changes.limit(50)), folder, 4, "commit_time")
    mirror = streams.orders_mirror(spark, fresh("cdc"))
    src = (spark.readStream.schema(schemas.ORDER_CHANGES).option("maxFilesPerTrigger", 1)
           .parquet(folder))
    mirror.start(src).awaitTermination()
    expected = cdc_apply(changes, "order_id", "lsn", columns=streams.STATE)
    assert sorted(mirror.mirror().collect()) == sorted(expected.collect())


def test_compacting_partials_keeps_results(spark):
    cascade = streams.views_cascade(spark, fresh("views-compact"))
    for i, row in enumerate(VIEWS):
        cascade.apply_batch(spark.createDataFrame([row], schemas.HOURLY_VIEWS), i)
    before = sorted(tuple(r) for r in cascade.read("yearly").collect())
    cascade.compact("yearly", 3)
    assert cascade.partials("yearly").count() < len(VIEWS)
    assert sorted(tuple(r) for r in cascade.read("yearly").collect()) == before
    cascade.apply_batch(spark.createDataFrame([VIEWS[0]], schemas.HOURLY_VIEWS), len(VIEWS))
    cascade.compact("yearly", len(VIEWS))
    after = sorted(tuple(r) for r in cascade.read("yearly").collect())
    assert after == [("Shop.test ", 2022, 7), ("shop.test", 2021, 28), ("shop.test", 2022, 8)]


def test_compacting_the_change_store_keeps_the_mirror(spark):
    schema = schemas.ORDER_CHANGES
    t = dt.datetime(2026, 10, 1, tzinfo=UTC)
    feed = [(1, "r", 1, None, "Cake", False, t, t), (2, "r", 2, None, "Pie", False, t, t),
            (3, "u", 1, None, "Cake 2", True, t, t), (4, "d", 2, None, None, None, t, t),
            (5, "c", 2, None, "Pie again", False, t, t), (6, "d", 1, None, None, None, t, t)]
    mirror = streams.orders_mirror(spark, fresh("cdc-compact"))
    for i, change in enumerate(feed[:4]):
        mirror.apply_batch(spark.createDataFrame([change], schema), i)
    mirror.compact(3)
    assert mirror.changes().count() == 2
    for i, change in enumerate(feed[4:], start=4):
        mirror.apply_batch(spark.createDataFrame([change], schema), i)
    expected = cdc_apply(spark.createDataFrame(feed, schema), "order_id", "lsn",
                         columns=streams.STATE)
    assert sorted(mirror.mirror().collect()) == sorted(expected.collect())
    assert [r["item"] for r in mirror.mirror().collect()] == ["Pie again"]


def test_cascade_compacts_while_streaming(spark):
    from olapkit.streaming.rollups import RollupCascade
    cascade = RollupCascade(spark, fresh("views-auto"), [streams.MONTHLY, streams.YEARLY],
                            compact_every=2)
    for i, row in enumerate(VIEWS):
        cascade.apply_batch(spark.createDataFrame([row], schemas.HOURLY_VIEWS), i)
    cascade.apply_batch(spark.createDataFrame([VIEWS[4]], schemas.HOURLY_VIEWS), 4)
    assert sorted(tuple(r) for r in cascade.read("yearly").collect()) == [
        ("Shop.test ", 2022, 7), ("shop.test", 2021, 24), ("shop.test", 2022, 8)]
    assert cascade.partials("monthly").count() < len(VIEWS)


def test_cdc_mirror_compacts_while_streaming(spark, sf0001):
    changes = spark.read.schema(schemas.ORDER_CHANGES).parquet(
        os.path.join(sf0001, "order_changes.parquet"))
    folder = fresh("cdc-auto-in")
    land(changes.unionByName(changes.limit(20)), folder, 5, "commit_time")
    mirror = streams.orders_mirror(spark, fresh("cdc-auto"), compact_every=2)
    src = (spark.readStream.schema(schemas.ORDER_CHANGES).option("maxFilesPerTrigger", 1)
           .parquet(folder))
    mirror.start(src).awaitTermination()
    expected = cdc_apply(changes, "order_id", "lsn", columns=streams.STATE)
    assert sorted(mirror.mirror().collect()) == sorted(expected.collect())
    assert mirror.changes().count() < changes.count()


def test_folder_tables_and_old_files_are_streamed_whole(spark, sf0001):
    folder = fresh("folder-tables")
    views = spark.read.parquet(os.path.join(sf0001, "hourly_views.parquet"))
    views.repartition(3).write.parquet(f"{folder}/hourly_views.parquet")
    old = next(f for f in os.listdir(f"{folder}/hourly_views.parquet") if f.startswith("part-"))
    os.utime(f"{folder}/hourly_views.parquet/{old}", (1_600_000_000, 1_600_000_000))

    def yearly(data_dir):
        return sorted(map(tuple, streams.run_rollup_views_cascade(spark, data_dir).collect()))

    assert yearly(folder) == yearly(sf0001) != []
