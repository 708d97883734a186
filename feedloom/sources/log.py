"""The message log: a bounded read of a topic and appends to it.

A log row has Spark's Kafka source layout. With a Kafka connector on the classpath the same
functions read and write a real topic (``format="kafka"`` plus its options); without one, a
Parquet dataset with the same columns stands in for the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.storage import is_folder

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def read_log(spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict | None = None,
             headers: bool = False) -> DataFrame:
    """Bounded scan of the whole log, earliest to latest offset, with the log's own columns.

    For ``fmt="kafka"`` pass ``subscribe`` and ``kafka.bootstrap.servers`` in ``options``;
    ``startingOffsets``/``endingOffsets`` default to the whole topic. The number of tasks follows the
    scan: ``minPartitions`` for Kafka, ``spark.sql.files.maxPartitionBytes`` for files. ``headers`` adds the
    column of that name, for logs whose messages were published with headers.
    """
    options, columns = dict(options or {}), LOG_COLUMNS + ["headers"] * headers
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("endingOffsets", "latest")
        options.setdefault("includeHeaders", str(headers).lower())
        return spark.read.format("kafka").options(**options).load().select(*columns)
    reader = spark.read.format(fmt).options(**options)
    if fmt != "parquet":
        reader = reader.schema(LOG_SCHEMA)
    return reader.load(path).select(*columns)


def read_log_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The log as an unbounded stream; each micro-batch holds offsets not yet processed."""
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**options).load().select(*LOG_COLUMNS)
    reader = spark.readStream.format(fmt).schema(LOG_SCHEMA).options(**options)
    if path.rstrip("/").endswith(f".{fmt}") and not is_folder(spark, path):
        # A single log file: watch its folder for that file name.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder).select(*LOG_COLUMNS)
    return reader.load(path).select(*LOG_COLUMNS)


def with_event_time(log: DataFrame) -> DataFrame:
    """Decoded payload next to the record time: partition, offset, json_value, event_time."""
    return log.select(
        "partition",
        "offset",
        F.col("value").cast("string").alias("json_value"),
        F.col("timestamp").alias("event_time"),
    )


def publish(messages: DataFrame, path: str | None = None, topic: str = "person-feed", fmt: str = "parquet",
            options: dict | None = None, next_offsets: DataFrame | None = None, partitions: int = 1,
            spread_by: list[str] | None = None, headers: list[str] | None = None) -> DataFrame:
    """Append keyless messages (a string or binary ``value`` column) to the log.

    Kafka assigns partitions and offsets itself. For the file stand-in the broker's work is
    done here: each message goes to partition ``hash(spread_by) mod partitions`` and gets the next
    free offset of that partition, continuing from ``next_offsets`` (columns ``partition`` and
    ``next_offset``, one row per log partition). Earlier messages are never rewritten: the write
    is a plain append. ``spread_by`` names columns that tell messages apart (default: the value), so
    that a body repeated a million times is spread over partitions and tasks. ``headers`` names columns that
    go with each message as Kafka headers, as text.
    Returns the appended rows as written.
    """
    spread_by = spread_by or ["value"]
    value = F.col("value").cast("binary")
    out = messages.select(
        F.lit(None).cast("binary").alias("key"), value.alias("value"), F.xxhash64(*spread_by).alias("_h"),
        F.struct(*spread_by).alias("_by"),
        F.array(*[F.struct(F.lit(h).alias("key"), F.col(h).cast("string").cast("binary").alias("value")) for h in headers or []]).alias("headers"),
    )
    kept = ["headers"] if headers else []
    if fmt == "kafka":
        out = out.select("key", "value", F.lit(topic).alias("topic"), *kept)
        out.write.format("kafka").options(**(options or {})).save()
        return out
    from feedloom.operators.relational import number_rows

    out = out.withColumn("partition", F.pmod("_h", F.lit(partitions)).cast("int"))
    if next_offsets is not None:
        out = out.join(F.broadcast(next_offsets.select("partition", "next_offset")), "partition", "left")
    else:
        out = out.withColumn("next_offset", F.lit(0).cast("long"))
    # Offsets are dense per partition, in hash order so that a retry gives the same ones.
    # The numbering is bucketed by hash range, so no task sorts a whole partition.
    out = out.withColumn("_base", F.coalesce(F.col("next_offset"), F.lit(0)) - 1)
    out = number_rows(out, ["partition"], "_h", ["_by"], base=F.col("_base"), per_group=True, name="offset",
                      bucket_width=1 << 50)
    out = out.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
        *kept,
    )
    out.write.mode("append").format(fmt).options(**(options or {})).save(path)
    return out
