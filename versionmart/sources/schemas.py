"""Declared schemas of the inputs and of the tables the library writes."""

from pyspark.sql import types as T

_TRACKED_FIELDS = [
    T.StructField("entity_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("route_category", T.StringType()),
    T.StructField("phone_type", T.StringType()),
]
_TRACKED_TAIL = [
    T.StructField("ping_ts", T.TimestampNTZType()),
    T.StructField("is_marketable", T.IntegerType()),
    T.StructField("is_existing_customer", T.IntegerType()),
    T.StructField("is_blacklisted", T.IntegerType()),
    T.StructField("address_class", T.StringType()),
    T.StructField("is_public", T.IntegerType()),
]

# One row per delivered source record per load run, as it lands.
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType())]
    + _TRACKED_FIELDS
    + [T.StructField("ping_result", T.StringType())]
    + _TRACKED_TAIL
    + [T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("remarks", T.StringType())]
)

# The run id and the twelve tracked values as delivered (ping_result still text).
SNAPSHOT_ROW_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields[:13])

# One row per stored version.
HISTORY_SCHEMA = T.StructType(
    _TRACKED_FIELDS
    + [T.StructField("ping_result", T.DoubleType())]
    + _TRACKED_TAIL
    + [
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("hash_key", T.StringType()),
    ]
)

# One row per load run.
LOAD_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("extract_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("comment", T.StringType()),
])

# The versioned fact table.
FACT_SCHEMA = T.StructType([
    T.StructField("hash_key", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("address_id", T.LongType()),
    T.StructField("phone_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("ping_id", T.LongType()),
    T.StructField("is_marketable", T.IntegerType()),
    T.StructField("is_existing_customer", T.IntegerType()),
    T.StructField("is_blacklisted", T.IntegerType()),
    T.StructField("is_public", T.IntegerType()),
    T.StructField("valid_from_id", T.IntegerType()),
    T.StructField("valid_to_id", T.IntegerType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
SNAPSHOT_ROW_COLUMNS = [f.name for f in SNAPSHOT_ROW_SCHEMA.fields]
