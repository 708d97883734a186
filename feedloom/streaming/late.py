"""Messages that arrive behind the watermark of their own log partition.

Spark's watermark is one for a whole stream, so a partition that runs ahead would make those of others
late. Here each partition has its own: the latest time at its lower offsets, less a delay. What a batch leaves
for the next is one row per partition, stored with the batch's results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.storage import exists

BUCKET_OFFSETS = 1 << 14
PARTITION = ["topic", "partition"]
HIGHEST = "topic string, partition int, high timestamp"


def behind_watermark(log: DataFrame, highest: DataFrame, delay: str, bucket_offsets: int = BUCKET_OFFSETS) -> DataFrame:
    """topic, partition, offset, timestamp and watermark of late messages.

    ``highest`` has the latest time of each partition before this part of the log. The running maximum is taken
    over buckets of offsets first and then inside each, so no task sorts a whole partition.
    """
    keys = [*PARTITION, "bucket"]
    rows = log.select(*PARTITION, "offset", "timestamp", F.floor(F.col("offset") / F.lit(bucket_offsets)).alias("bucket")).repartition(*keys)
    buckets = rows.groupBy(*keys).agg(F.max("timestamp").alias("top"))
    earlier = Window.partitionBy(*PARTITION).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = buckets.withColumn("prior", F.max("top").over(earlier)).join(F.broadcast(highest), PARTITION, "left")
    prior = prior.select(*keys, F.greatest("prior", "high").alias("prior"))
    lower = Window.partitionBy(*keys).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.greatest("prior", F.max("timestamp").over(lower))
    marked = rows.join(prior, keys).withColumn("watermark", ahead - F.expr(f"interval {delay}"))
    return marked.where("timestamp < watermark").select(*PARTITION, "offset", "timestamp", "watermark")


class LateMessages:
    """A ``foreachBatch`` function that writes late messages to ``<root>/late``, one folder per batch.

    Each partition must arrive in offset order from batch to batch; where the log is cut makes no
    difference. A replayed batch starts from what the batch before it left and replaces its own output.
    ``root`` belongs to one checkpoint.
    """

    def __init__(self, root: str, delay: str = "15 minutes"):
        self.root, self.delay = root, delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, schema = f"{self.root}/highest/batch={batch_id - 1}", T._parse_datatype_string(HIGHEST)
        if batch_id and exists(spark, before):
            highest = spark.read.schema(schema).parquet(before)
        else:
            highest = spark.createDataFrame([], schema)
        behind_watermark(batch, highest, self.delay).write.mode("overwrite").parquet(f"{self.root}/late/batch={batch_id}")
        now = batch.groupBy(*PARTITION).agg(F.max("timestamp").alias("high")).unionByName(highest)
        now.groupBy(*PARTITION).agg(F.max("high").alias("high")).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/highest/batch={batch_id}")

    def read(self, spark) -> DataFrame:
        return spark.read.parquet(f"{self.root}/late").drop("batch")


def watch(log_stream: DataFrame, late: LateMessages, checkpoint: str, interval: str | None = None):
    """Start the query. Without ``interval`` it processes what is available and stops."""
    writer = log_stream.writeStream.foreachBatch(late).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()
