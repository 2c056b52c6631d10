"""Declared schemas of the log, storage and feed tables.

Every reader passes one of these; nothing is inferred from the files.  The
types follow the server's own: ``UInt8`` flags are ``smallint``, unsigned
64-bit fingerprints are stored as signed ``bigint``, ``DateTime`` is a UTC
``timestamp``.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, ByteType, DateType,
                               DecimalType, DoubleType, IntegerType, LongType, MapType,
                               ShortType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

STRING, LONG, INT, SHORT, BYTE = StringType(), LongType(), IntegerType(), ShortType(), ByteType()
DOUBLE, BOOLEAN, DATE, BINARY = DoubleType(), BooleanType(), DateType(), BinaryType()
TIMESTAMP, TIMESTAMP_NTZ = TimestampType(), TimestampNTZType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


QUERY_LOG = _schema(
    ("host", STRING),
    ("type", STRING),
    ("event_date", DATE),
    ("event_time", TIMESTAMP),
    ("event_time_microseconds", TIMESTAMP),
    ("query_start_time", TIMESTAMP),
    ("initial_query_start_time", TIMESTAMP),
    ("query_duration_ms", LONG),
    ("read_rows", LONG),
    ("read_bytes", LONG),
    ("written_rows", LONG),
    ("result_rows", LONG),
    ("memory_usage", LONG),
    ("query", STRING),
    ("normalized_query_hash", LONG),
    ("query_kind", STRING),
    ("tables", ArrayType(STRING)),
    ("projections", ArrayType(STRING)),
    ("exception_code", INT),
    ("exception", STRING),
    ("user", STRING),
    ("query_id", STRING),
    ("initial_query_id", STRING),
    ("is_initial_query", SHORT),
    ("ProfileEvents", MapType(STRING, LONG)),
    ("Settings", MapType(STRING, STRING)),
)

PART_LOG = _schema(
    ("host", STRING),
    ("event_time", TIMESTAMP),
    ("event_time_microseconds", TIMESTAMP),
    ("event_type", STRING),
    ("database", STRING),
    ("table", STRING),
    ("partition_id", STRING),
    ("part_name", STRING),
    ("rows", LONG),
    ("size_in_bytes", LONG),
    ("merged_from", ArrayType(STRING)),
    ("duration_ms", LONG),
    ("error", INT),
    ("query_id", STRING),
)

PARTS = _schema(
    ("host", STRING),
    ("database", STRING),
    ("table", STRING),
    ("partition", STRING),
    ("name", STRING),
    ("active", SHORT),
    ("disk_name", STRING),
    ("level", INT),
    ("rows", LONG),
    ("marks", LONG),
    ("bytes_on_disk", LONG),
    ("data_compressed_bytes", LONG),
    ("data_uncompressed_bytes", LONG),
    ("modification_time", TIMESTAMP),
)

MERGES = _schema(
    ("host", STRING),
    ("database", STRING),
    ("table", STRING),
    ("elapsed", DOUBLE),
    ("progress", DOUBLE),
    ("num_parts", LONG),
    ("result_part_name", STRING),
    ("is_mutation", SHORT),
    ("total_size_bytes_compressed", LONG),
    ("rows_read", LONG),
    ("memory_usage", LONG),
    ("snapshot_time", TIMESTAMP),
)

MUTATIONS = _schema(
    ("host", STRING),
    ("database", STRING),
    ("table", STRING),
    ("mutation_id", STRING),
    ("command", STRING),
    ("create_time", TIMESTAMP),
    ("parts_to_do_names", ArrayType(STRING)),
    ("parts_to_do", LONG),
    ("is_done", SHORT),
    ("latest_fail_time", TIMESTAMP),
    ("latest_fail_reason", STRING),
)

TEXT_LOG = _schema(
    ("host", STRING),
    ("event_time", TIMESTAMP),
    ("event_time_microseconds", TIMESTAMP),
    ("thread_name", STRING),
    ("level", STRING),
    ("logger_name", STRING),
    ("message", STRING),
    ("query_id", STRING),
)

ACCESS_LINES = _schema(
    ("file_name", STRING),
    ("line_number", LONG),
    ("line", STRING),
)

TOPIC_MESSAGES = _schema(
    ("topic", STRING),
    ("partition", INT),
    ("offset", LONG),
    ("timestamp", TIMESTAMP),
    ("key", BINARY),
    ("value", BINARY),
)

PRICE_PAID_RAW = _schema(
    ("uuid_string", STRING),
    ("price_string", STRING),
    ("time", STRING),
    ("postcode", STRING),
    ("a", STRING),
    ("b", STRING),
    ("c", STRING),
    ("addr1", STRING),
    ("addr2", STRING),
    ("street", STRING),
    ("locality", STRING),
    ("town", STRING),
    ("district", STRING),
    ("county", STRING),
    ("d", STRING),
    ("e", STRING),
)

STORY_ITEM_COLUMNS = _schema(
    ("update_time", LONG),
    ("id", LONG),
    ("deleted", SHORT),
    ("type", BYTE),
    ("by", STRING),
    ("time", LONG),
    ("text", STRING),
    ("dead", SHORT),
    ("parent", LONG),
    ("poll", LONG),
    ("kids", ArrayType(LONG)),
    ("url", STRING),
    ("score", INT),
    ("title", STRING),
    ("parts", ArrayType(LONG)),
    ("descendants", INT),
)

STORY_ITEMS = StructType(STORY_ITEM_COLUMNS.fields
                         + _schema(
    ("source_file", STRING),
).fields)

HOURLY_VIEWS = _schema(
    ("domain_name", STRING),
    ("event_time", TIMESTAMP),
    ("count_views", LONG),
)

ORDER_CHANGES = _schema(
    ("lsn", LONG),
    ("op", STRING),
    ("order_id", LONG),
    ("order_total_usd", DecimalType(5, 2)),
    ("item", STRING),
    ("cancelled_ind", BOOLEAN),
    ("update_ts", TIMESTAMP),
    ("commit_time", TIMESTAMP),
)

ORDER_STATE = _schema(
    ("order_id", LONG),
    ("order_total_usd", DecimalType(5, 2)),
    ("item", STRING),
    ("cancelled_ind", BOOLEAN),
    ("update_ts", TIMESTAMP),
)

CUSTOMER = _schema(
    ("c_custkey", LONG),
    ("c_name", STRING),
    ("c_nationkey", INT),
    ("c_acctbal", DOUBLE),
    ("c_mktsegment", STRING),
)

ORDERS = _schema(
    ("o_orderkey", LONG),
    ("o_custkey", LONG),
    ("o_orderstatus", STRING),
    ("o_totalprice", DOUBLE),
    ("o_orderdate", TIMESTAMP_NTZ),
    ("o_orderpriority", STRING),
)

SENSOR_READINGS = _schema(
    ("readings_id", INT),
    ("time", TIMESTAMP),
    ("temperature", DecimalType(5, 2)),
    ("date", DATE),
)

ACCESS_LOGS = _schema(
    ("ip", STRING),
    ("date", TIMESTAMP),
    ("method", STRING),
    ("url", STRING),
    ("statusCode", INT),
    ("browser", STRING),
)

PRICE_PAID = _schema(
    ("price", LONG),
    ("date", DATE),
    ("postcode1", STRING),
    ("postcode2", STRING),
    ("type", STRING),
    ("is_new", SHORT),
    ("duration", STRING),
    ("addr1", STRING),
    ("addr2", STRING),
    ("street", STRING),
    ("locality", STRING),
    ("town", STRING),
    ("district", STRING),
    ("county", STRING),
)

INGEST_LOG = _schema(
    ("file_name", STRING),
    ("rows_processed", LONG),
    ("status", STRING),
    ("processing_start_time", TIMESTAMP),
    ("processing_end_time", TIMESTAMP),
)

METRICS = _schema(("host", STRING), ("metric", STRING), ("value", LONG))

TABLES = {
    "metrics": METRICS,
    "query_log": QUERY_LOG,
    "part_log": PART_LOG,
    "parts": PARTS,
    "merges": MERGES,
    "mutations": MUTATIONS,
    "text_log": TEXT_LOG,
    "access_lines": ACCESS_LINES,
    "reading_messages": TOPIC_MESSAGES,
    "price_paid_raw": PRICE_PAID_RAW,
    "story_items": STORY_ITEMS,
    "hourly_views": HOURLY_VIEWS,
    "order_changes": ORDER_CHANGES,
    "customer": CUSTOMER,
    "orders": ORDERS,
}

