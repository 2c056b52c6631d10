"""Feeds, table jobs and layout jobs on small built rows and the stored tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from olapkit.plans import access_logs, layout, price_paid
from olapkit.plans.orders import insert_with_defaults
from olapkit.sources import schemas
from olapkit.streaming.batching import InsertBatcher, session_for_tiny_files
from olapkit.tables import TableSpec, checked_insert, create_table

UTC = dt.timezone.utc


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"olapkit-{prefix}-")


# ---------------------------------------------------------------------------
# Access logs

LINES = [
    '192.0.2.1 - - [30/May/2024:21:30:00 +0000] "GET /docs HTTP/1.1" 200 512 "-" "ExampleBrowser/1.0"',
    '2001:db8::1 - - [30/May/2024:23:30:00 -0200] "get /a?b=c HTTP/1.1" 404 0 "-" "-"',
    '192.0.2.2 - - [30/May/2024:21:30:00 +0000] "-" 400 0 "-" "-"',
    '192.0.2.3 - - [30/May/2024:21:30:00 +0000] "GET /trunc',
    '',
    '\x16\x03\x01\x00',
    '192.0.2.4 - - [31/May/2024:01:00:00 +0000] "POST /ü/ß HTTP/1.1" 500 12 "ref" "Agent \\"x\\" 2"',
]


def test_parse_access_lines(spark):
    # Made-up log lines for the test, with junk, truncated and empty ones.
    df = spark.createDataFrame([(f"f{i}", i, line) for i, line in enumerate(LINES)],
                               schemas.ACCESS_LINES)
    got = [tuple(r) for r in access_logs.parse_access_lines(df).orderBy("ip").collect()]
    assert got == [
        ("192.0.2.1", dt.datetime(2024, 5, 30, 21, 30), "GET", "/docs", 200, "ExampleBrowser/1.0"),
        ("192.0.2.4", dt.datetime(2024, 5, 31, 1, 0), "POST", "/ü/ß", 500, 'Agent \\"x\\" 2'),
        ("2001:db8::1", dt.datetime(2024, 5, 31, 1, 30), "get", "/a?b=c", 404, "-"),
    ]


def test_ordered_queue_takes_files_once_in_name_order(spark, sf0001):
    lines = spark.read.schema(schemas.ACCESS_LINES).parquet(
        os.path.join(sf0001, "access_lines.parquet"))
    queue = access_logs.access_log_queue(spark, fresh("queue"), max_files_per_batch=7)
    first_names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    assert queue.run_once(lines) == 7
    queue.run(lines)
    queue.run(lines)
    log = queue.ingest_log().orderBy("file_name").collect()
    assert [r["file_name"] for r in log] == first_names
    assert queue.table().count() == access_logs.parse_access_lines(lines).count()
    assert sum(r["rows_processed"] for r in log) == queue.table().count()
    # A file whose name sorts before the high-water mark is not taken late.
    late = spark.createDataFrame([("a-late.log", 1, LINES[0])], schemas.ACCESS_LINES)
    assert queue.run_once(late) == 0


# ---------------------------------------------------------------------------
# Property sales


def test_price_paid_rules_and_rejects(spark):
    # Made-up sales rows for the test, one per rule.
    raw = [
        ("{1}", "100000", "2020-01-02 00:00", "AB1 2CD", "T", "Y", "F", "1", None, "S", "", "TOWN", "D", "C", "A", "A"),
        ("{2}", " 250000 ", "03/04/2021", "AB12CD", "S", "N", "L", "2", "", "S", "", "TOWN", "D", "C", "A", "C"),
        ("{3}", "1,000", "2020-01-02 00:00", "AB1 2CD", "D", "N", "U", "3", "", "S", "", "T", "D", "C", "A", "A"),
        ("{4}", "5", "2020-00-02 00:00", None, "F", "N", "F", "4", "", "S", "", "T", "D", "C", "A", "D"),
        ("{5}", "5", "2020-01-02 00:00", "x y z", "t", "N", "F", "5", "", "S", "", "T", "D", "C", "A", "A"),
        ("{6}", "4294967296", "2020-01-02 00:00", "x", "O", "N", "X", "6", "", "S", "", "T", "D", "C", "A", "A"),
        ("{7}", "0", "02/29/2020", None, "O", "N", "U", "7", "", "S", "", "T", "D", "C", "A", "A"),
    ]
    df = spark.createDataFrame(raw, schemas.PRICE_PAID_RAW)
    root = fresh("price")
    out = price_paid.load_price_paid(df, root, shards=3)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (0, dt.date(2020, 2, 29), "", "", "other", 0, "unknown", "7", "", "S", "", "T", "D", "C"),
        (100000, dt.date(2020, 1, 2), "AB1", "2CD", "terraced", 1, "freehold", "1", "", "S", "",
         "TOWN", "D", "C"),
        (250000, dt.date(2021, 3, 4), "AB12CD", "", "semi-detached", 0, "leasehold", "2", "", "S",
         "", "TOWN", "D", "C"),
    ]
    rejected = spark.read.parquet(f"{root}/rejected").collect()
    assert len(rejected) == 4 and all(r["reason"] for r in rejected)
    shards = spark.read.parquet(f"{root}/sales").groupBy("shard").count().collect()
    assert sum(r["count"] for r in shards) == 3


# ---------------------------------------------------------------------------
# Typed tables


def test_insert_with_defaults_and_checked_insert(spark, sf0001):
    changes = spark.read.schema(schemas.ORDER_CHANGES).parquet(
        os.path.join(sf0001, "order_changes.parquet"))
    path = fresh("defaults") + "/orders"
    out = insert_with_defaults(spark, changes, path)
    deletes = changes.where(F.col("op") == "d").count()
    assert out.count() == deletes
    assert out.where((F.col("item") != "") | (F.col("order_total_usd") != 0)
                     | F.col("cancelled_ind")).count() == 0
    insert_with_defaults(spark, changes, path)
    assert spark.read.parquet(path).count() == 2 * deletes

    spec = TableSpec.from_ddl("labels", "name string, t date, label smallint",
                              ranges={"label": (0, 255)})
    rows = spark.createDataFrame([("a", dt.date(2020, 1, 1), 7), ("b", dt.date(2020, 1, 1), 256),
                                  ("c", dt.date(2020, 1, 1), -1), ("d", None, 255)],
                                 "n string, d date, v bigint")
    root = fresh("checked")
    accepted = checked_insert(rows, spec, f"{root}/t", f"{root}/rejected")
    assert sorted(r["name"] for r in accepted.collect()) == ["a", "d"]
    assert spark.read.parquet(f"{root}/rejected").count() == 2


def test_create_table_modes(spark, sf0001):
    parts = spark.read.schema(schemas.PARTS).parquet(os.path.join(sf0001, "parts.parquet"))
    root = fresh("create")
    spec = TableSpec("parts_copy_" + os.path.basename(root).replace("-", "_"), parts.schema,
                     ("database", "table", "partition"))
    assert create_table(spark, "olapkit_test", spec, root).count() == 0
    location = spark.sql(f"DESCRIBE TABLE EXTENDED olapkit_test.{spec.name}") \
        .where("col_name = 'Location'").first()["data_type"]
    parts.limit(3).write.mode("append").parquet(location)
    assert create_table(spark, "olapkit_test", spec, root).count() == 3
    replaced = create_table(spark, "olapkit_test", spec, root, mode="or_replace")
    assert replaced.count() == 0 and replaced.schema == parts.schema


# ---------------------------------------------------------------------------
# Avro framing


def zigzag(n: int) -> bytes:
    z, out = (n << 1) ^ (n >> 63), bytearray()
    while True:
        b, z = z & 0x7F, z >> 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return bytes(out)


# ---------------------------------------------------------------------------
# Layout and lifecycle


def query_log(spark, data_dir):
    return spark.read.schema(schemas.QUERY_LOG).parquet(os.path.join(data_dir, "query_log.parquet"))


def test_set_index_never_loses_rows(spark, sf0001):
    log = query_log(spark, sf0001)
    root = fresh("setidx")
    (log.repartitionByRange("event_date", "normalized_query_hash")
     .sortWithinPartitions("normalized_query_hash")
     .write.option("maxRecordsPerFile", 40).parquet(f"{root}/blocks"))
    hashes = [r[0] for r in log.select("normalized_query_hash").distinct().limit(3).collect()]
    stored = spark.read.schema(schemas.QUERY_LOG).parquet(f"{root}/blocks")
    layout.build_set_index(stored, "normalized_query_hash", cap=5).write.parquet(f"{root}/index")
    index = spark.read.schema(layout.INDEX_SET_SCHEMA).parquet(f"{root}/index")
    columns = ["query_id", "type", "normalized_query_hash"]
    for wanted in (hashes, hashes[:1], [-1]):
        rows, report = layout.search_set_index(stored, index, wanted)
        full = log.where(F.col("normalized_query_hash").isin(wanted))
        assert sorted(rows.select(columns).collect()) == sorted(full.select(columns).collect())
        assert report["blocks_skipped"] > 0
        assert report["blocks_read"] + report["blocks_skipped"] == report["blocks_total"]
        # The scan opens no other files than the report says.
        assert rows.select(F.input_file_name()).distinct().count() <= report["blocks_read"]

    # Files written after the index are read by every search.
    log.limit(50).write.mode("append").parquet(f"{root}/blocks")
    grown = spark.read.schema(schemas.QUERY_LOG).parquet(f"{root}/blocks")
    rows, report = layout.search_set_index(grown, index, hashes)
    assert rows.count() == grown.where(F.col("normalized_query_hash").isin(hashes)).count()
    assert report["blocks_skipped"] > 0


def test_token_index_never_loses_rows(spark, sf0001):
    text = spark.read.schema(schemas.TEXT_LOG).parquet(os.path.join(sf0001, "text_log.parquet"))
    root = fresh("tokidx")
    text.write.option("maxRecordsPerFile", 20).parquet(f"{root}/blocks")
    cols = ["host", "event_time_microseconds", "message"]
    stored = spark.read.schema(schemas.TEXT_LOG).parquet(f"{root}/blocks")
    layout.build_token_index(stored, "message").write.parquet(f"{root}/index")
    index = spark.read.schema(layout.TOKEN_INDEX_SCHEMA).parquet(f"{root}/index")
    for token in ["MEMORY", "Starting", "nothing0here"]:
        rows, report = layout.token_search(stored, index, "message", token)
        rows = rows.select(cols)
        pattern = f"(^|[^A-Za-z0-9]){token}([^A-Za-z0-9]|$)"
        brute = [tuple(r) for r in text.select(*cols).collect()
                 if r["message"] is not None and re.search(pattern, r["message"])]
        assert sorted(tuple(r) for r in rows.collect()) == sorted(brute)
    assert report["blocks_read"] == 0
    substring = layout.substring_search(spark, f"{root}/blocks", schemas.TEXT_LOG, "message",
                                        "MEMORY", cols)
    assert substring.count() >= rows.count()


def test_a_time_filter_opens_only_the_days_it_covers(spark, sf0001):
    log, path = query_log(spark, sf0001), fresh("daily") + "/log"
    layout.write_daily(log, path)
    start, end = dt.datetime(2026, 10, 4, 22, tzinfo=UTC), dt.datetime(2026, 10, 6, 3, tzinfo=UTC)
    found = layout.read_between(spark, path, start, end)
    assert found.count() == log.where(F.col("event_time").between(F.lit(start), F.lit(end))).count() > 0
    for days in ("04", "05", "06"):
        assert os.path.isdir(f"{path}/event_date=2026-10-{days}")
    # Damaged files of other days would fail the read if it opened them.
    for day in os.listdir(path):
        if day.startswith("event_date=") and not "2026-10-04" <= day[11:] <= "2026-10-06":
            for name in os.listdir(f"{path}/{day}"):
                if name.endswith(".parquet"):
                    with open(f"{path}/{day}/{name}", "wb") as file:
                        file.write(b"damaged for the test")
    spark.catalog.refreshByPath(path)
    assert layout.read_between(spark, path, start, end).select(F.sum("read_rows")).first()[0] is not None
    one = spark.read.schema(schemas.QUERY_LOG).parquet(path).where("event_date = date'2026-10-05'")
    for _, rows in one.select(F.input_file_name().alias("f"), "normalized_query_hash", "event_time").toPandas().groupby("f"):
        keys = list(zip(rows["normalized_query_hash"], rows["event_time"]))
        assert keys == sorted(keys)


def unread_files(table) -> int:
    """Data files below the table's root that hold no row of the table."""
    stored = sum(name.endswith(".parquet") for _, _, names in os.walk(table.root) for name in names)
    return stored - table.read().select(F.input_file_name()).distinct().count()


def test_ttl_tiers_backup_and_inventory(spark, sf0001):
    log = query_log(spark, sf0001)
    counts = {r[0]: r[1] for r in log.groupBy("event_date").count().collect()}
    table = layout.query_log_table(spark, fresh("life"))
    layout.write_sorted_partitions(log, table, max_records_per_file=100)

    inventory = layout.table_inventory(table.read(), "event_date").collect()
    per_day = {}
    for r in inventory:
        per_day[r["partition"]] = per_day.get(r["partition"], 0) + r["rows"]
        assert r["compressed_bytes"] > 0 and r["bytes"] > 0
    assert per_day == counts
    assert len({r["file_path"] for r in inventory}) == len(inventory)

    moves = layout.apply_tiers(table, dt.datetime(2026, 10, 15, tzinfo=UTC))
    assert moves and layout.apply_tiers(table, dt.datetime(2026, 10, 15, tzinfo=UTC)) == []
    later = layout.apply_tiers(table, dt.datetime(2026, 10, 15, tzinfo=UTC),
                               rules=[(2, "warm"), (20, "cold")])
    assert later
    placed = {r["event_date"]: r["_volume"] for r in
              table.read(with_location=True).select("event_date", "_volume").distinct().collect()}
    for day, volume in placed.items():
        age = (dt.date(2026, 10, 15) - day).days
        assert volume == ("cold" if age >= 20 else "warm" if age >= 2 else "default")
    assert table.read().count() == log.count()
    assert unread_files(table) == 0

    backup = layout.backup_partition(table.read(), dt.date(2026, 10, 7), fresh("backup") + "/p")
    assert tuple(backup.first()) == (dt.date(2026, 10, 7), counts[dt.date(2026, 10, 7)], True)

    result = layout.expire_rows(table, dt.datetime(2026, 11, 5, tzinfo=UTC), 30)
    kept = {r[0]: r[1] for r in table.read().groupBy("event_date").count().collect()}
    assert kept == {d: n for d, n in counts.items() if d + dt.timedelta(days=30) > dt.date(2026, 11, 5)}
    assert result["dropped"] and unread_files(table) == 0


def test_sorted_copy_follows_appends(spark, sf0001):
    log = query_log(spark, sf0001)
    first, later = log.where(F.col("event_date") < F.lit(dt.date(2026, 10, 8))), \
        log.where(F.col("event_date") >= F.lit(dt.date(2026, 10, 8)))
    job = layout.SortedCopy(spark, fresh("copy"), schemas.QUERY_LOG, ["user", "event_time"])
    job.backfill(first)
    job.append(later)
    expected = {r[0]: r[1] for r in log.groupBy("user").count().collect()}
    assert {r[0]: r[1] for r in job.read_copy().groupBy("user").count().collect()} == expected
    assert job.base.read(schemas.QUERY_LOG).count() == log.count()
    user = sorted(expected)[0]
    assert job.for_user(user).count() == expected[user]


def test_compaction_reduces_files_and_keeps_latest(spark, sf0001):
    from olapkit.plans.stories import compact_story_table, latest_story_versions
    from olapkit.storage import VersionedTable
    items = spark.read.schema(schemas.STORY_ITEMS).parquet(os.path.join(sf0001, "story_items.parquet"))
    table = VersionedTable(spark, fresh("compact"))
    gen = table.new_generation()
    items.drop("source_file").repartition(40).write.parquet(gen)
    table.switch_to(gen)
    before = len({r[0] for r in table.read(schemas.STORY_ITEM_COLUMNS)
                  .select(F.input_file_name()).collect()})
    out = compact_story_table(spark, table.root)
    after = len({r[0] for r in table.read(schemas.STORY_ITEM_COLUMNS)
                 .select(F.input_file_name()).collect()})
    assert after < before
    expected = latest_story_versions(items).select(*out.columns)
    assert sorted(out.collect()) == sorted(expected.collect())


def test_file_mirror_takes_each_file_once(spark, sf0001):
    from olapkit.plans.stories import mirror_story_files
    items = spark.read.schema(schemas.STORY_ITEMS).parquet(os.path.join(sf0001, "story_items.parquet"))
    landing, root = fresh("landing"), fresh("mirror")
    names = sorted(r[0] for r in items.select("source_file").distinct().collect())
    half = names[: len(names) // 2]
    items.where(F.col("source_file").isin(half)).repartition("source_file") \
        .write.partitionBy("source_file").parquet(f"{landing}/a")
    first = mirror_story_files(spark, landing, root).count()
    items.where(~F.col("source_file").isin(half)).repartition("source_file") \
        .write.partitionBy("source_file").parquet(f"{landing}/b")
    out = mirror_story_files(spark, landing, root)
    assert first < out.count() == items.count()
    assert sorted(out.collect()) == sorted(items.drop("source_file").collect())


def test_declared_schema_scan_fails_on_mistyped_files(spark):
    from olapkit.sources.tables import scan_table
    path = fresh("mistyped") + "/t"
    spark.createDataFrame([("x", "12")], "query_id string, query_duration_ms string") \
        .write.parquet(path)
    declared = schemas._schema(("query_id", schemas.STRING), ("query_duration_ms", schemas.LONG))
    with pytest.raises(Exception):
        scan_table(spark, path, declared).collect()


def test_retention_keeps_files_of_earlier_runs(spark, sf0001):
    root = fresh("earlier")
    layout.write_sorted_partitions(query_log(spark, sf0001), layout.query_log_table(spark, root))
    later = layout.query_log_table(spark, root)
    result = layout.expire_rows(later, dt.datetime(2026, 11, 5, tzinfo=UTC), 30)
    assert result["dropped"] and result["removed"] == [] and unread_files(later) > 0


def test_checksum_tells_multisets_apart(spark):
    def of(rows):
        return layout.checksum(spark.createDataFrame(rows, "a string, b string, m map<string,int>"))

    rows = [("x", None, {"k": 1, "l": 2}), ("x", None, {"k": 1, "l": 2}), (None, "x", None)]
    assert of(rows) == of([rows[2], ("x", None, {"l": 2, "k": 1}), rows[0]])
    assert of(rows) != of([rows[0], rows[2], rows[2]])
    assert of(rows) != of([(None, "x", {"k": 1, "l": 2}), rows[0], rows[2]])


def test_many_tiny_inserts_take_few_tasks(spark):
    spool, root = fresh("tiny"), fresh("gathered")
    for i in range(250):
        with open(f"{spool}/{i}.json", "w") as file:
            file.write(json.dumps({"domain_name": f"{i}\n\u00e9", "event_time": "2024-05-01T00:00:00.000001Z",
                                   "count_views": i or None}))
    batcher = InsertBatcher(spark, root, schemas.HOURLY_VIEWS)
    query = batcher.start(batcher.spool_stream(spool, file_format="json"), drain=True)
    query.awaitTermination()
    rows = batcher.table().withColumn("event_time", F.col("event_time").cast("string")).collect()
    assert sorted(tuple(r) for r in rows) == sorted(
        (f"{i}\n\u00e9", "2024-05-01 00:00:00.000001", i or None) for i in range(250))
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup(str(query.runId))
              for stage in status.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 200


def test_session_for_tiny_files_when_settings_of_the_application_differ(spark):
    # A session joined later holds settings that only the start of the application can change.
    joined = SparkSession.builder.config("spark.ui.retainedJobs", "901").getOrCreate()
    session = session_for_tiny_files(joined)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "64k"
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        assert session.conf.get(name) == joined.conf.get(name)


def test_sales_load_from_headerless_csv(spark):
    from olapkit.plans.price_paid import load_price_paid_csv
    # Made-up sales: a good one, one with an unknown tenure and a line cut short.
    lines = ['"{A1}","250000","2020-03-05 00:00","ZZ1 9AA","T","Y","F","THE ""OLD"" MILL, 2","","LOW LANE"'
             ',"","FENTON","FENTON","MARSH","A","A"',
             '"{A2}","90000","2021-04-01 00:00","ZZ1 9AB","F","N","X","7","","LOW LANE","","FENTON","FENTON"'
             ',"MARSH","A","A"',
             '"{A3}","90000","2021-04-01 00:00","ZZ1 9AB","F","N","L"']
    source, root = fresh("sales-csv"), fresh("sales")
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{source}/files")
    sales = load_price_paid_csv(spark, f"{source}/files", f"{root}/loaded").collect()
    assert [(r["price"], r["postcode2"], r["type"], r["addr1"]) for r in sales] == [
        (250000, "9AA", "terraced", 'THE "OLD" MILL, 2')]
    rejected = spark.read.parquet(f"{root}/loaded/rejected").select("reason").collect()
    assert sorted(r[0] for r in rejected) == ["malformed line", "unknown tenure"]
