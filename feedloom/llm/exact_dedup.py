"""Exact deduplication of a growing folder of texts by a stream that remembers every text it has seen.

The stream's state lies in RocksDB on the executors' disks, is backed up to the checkpoint, and never
expires. For each digest it keeps the greatest key among equal texts, where that row's text
lies (file and row), and how often the text came. A digest that came more than once is a hit, and only
hits are compared byte for byte with the text at the remembered place.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.storage import fresh_dir

MAX_BROADCAST_ROWS = 1_000_000
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Else every partition of the state reserves some megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(source: DataFrame, key: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """key, normalised text, its digest and its place, of a batch or a stream of files."""
    plain = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), ascii_uppercase, ascii_lowercase)
    # Batch and streaming reads write the slashes after a scheme differently.
    file = F.regexp_replace("_metadata.file_path", "^([a-z0-9]+):/+", "$1:/")
    return source.select(F.col(f"`{key}`").alias("key"), plain.alias("text"), digest(plain).alias("digest"), F.struct(file.alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"))


def remember(spark: SparkSession, path: str, checkpoint: str, key: str = "doc_id", text: str = "text",
             digest: Callable[[Column], Column] = sha256, batch_bytes: int = 1 << 40) -> DataFrame:
    """Read what is new in the Parquet file or folder ``path`` into the state at ``checkpoint``.

    Returns the state: ``digest``, ``kept`` (key and place of the row that stays) and ``copies``. A restart
    continues after the last finished batch of ``batch_bytes``. Equal texts are counted before
    they travel, so a text that a third of all rows hold is no hot key.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", str(batch_bytes))
    if not files.getFileStatus(target).isDirectory():
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    seen = _rows(reader.parquet(path), key, text, digest)
    state = seen.groupBy("digest").agg(F.max(F.struct("key", "place")).alias("kept"), F.count("*").alias("copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = state.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    stored = spark.read.format("statestore").load(checkpoint)
    return stored.select("key.digest", F.col("value.max").alias("kept"), F.col("value.count").alias("copies"))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deduplicate(spark: SparkSession, path: str, checkpoint: str | None = None, key: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``key``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row of the Parquet dataset ``path``.

    Texts are equal when they are identical after lower-casing A to Z; null counts as empty. Of equal
    texts the row with the greatest key stays; rows that repeat a key are told apart by their place, so
    exactly one row of a group is ``kept``. Null keys come last. An empty table gives no rows.
    Pass the ``checkpoint`` of an earlier call to read only files that were added since; files must not
    be changed or removed between calls. Texts whose digests agree by chance are told apart.
    """
    repeated_path = fresh_dir(spark, "repeated-texts")
    state = remember(spark, path, checkpoint or fresh_dir(spark, "seen-texts"), key, text, digest)
    state.where("copies > 1").write.parquet(repeated_path)
    repeated = _small(spark.read.schema(state.schema).parquet(repeated_path))
    rows = _rows(spark.read.parquet(path), key, text, digest)

    hits = rows.join(repeated, "digest")
    compared = hits.groupBy("digest", "text").agg(F.max((F.col("place") == F.col("kept.place")).cast("int")).alias("same"))
    chance = compared.where("same = 0").select("digest").distinct()
    chance_path = fresh_dir(spark, "equal-digests")
    chance.write.parquet(chance_path)
    chance = spark.read.schema(chance.schema).parquet(chance_path)
    if chance.isEmpty():
        found = rows.drop("text").join(repeated, "digest", "left")
    else:
        apart = rows.join(chance, "digest", "left_semi").groupBy("digest", "text").agg(F.max(F.struct("key", "place")).alias("kept"), F.count("*").alias("copies"))
        whole = rows.join(chance, "digest", "left_anti").drop("text").join(repeated, "digest", "left")
        found = whole.unionByName(rows.join(chance, "digest", "left_semi").join(apart, ["digest", "text"]).drop("text"))
    return found.select(
        F.col("key").alias(key),
        F.when(F.col("kept").isNull(), F.col("key")).otherwise(F.col("kept.key")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("place") == F.col("kept.place"), F.lit(True)).alias("kept"),
        "digest",
    )


def distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when each text is kept once."""
    return deduplicate(spark, f"{tables_dir}/documents.parquet").withColumnRenamed("digest", "text_sha256")
