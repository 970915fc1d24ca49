"""Continuous ingestion of raw bars into the clean bar table.

The raw feed is read with Structured Streaming. Each micro-batch is merged
into a Parquet clean bar table:

1. invalid rows of the batch are written to the quarantine folder of that
   batch id;
2. the batch's valid rows and the stored winners of the instruments' days
   that it touches are reduced to one winner per key with the same
   rule as the batch job (latest arrival, then larger close, then larger
   base volume);
3. only the partitions with those days are overwritten.

A partition holds the days of about a month for a share of the instruments. So
the number of folders grows with time, but not with the instruments, and a batch
of new bars leaves earlier months alone.

Choosing the winner is a commutative maximum, so the final table does not
depend on arrival order or on how rows were grouped into batches, and a
batch replayed after a failure rewrites the same partitions with the same
rows. Progress lives in the query's checkpoint folder; restarting with the
same folders resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickframe.config import checkpointer
from tickframe.sources.bars import BAR_COLUMNS, clean_bars, normalise_bars, quarantine_bars
from tickframe.sources.published import PARTITION, partition_key

#: An instrument's day: what a batch replaces as a whole.
PARTITIONS = [PARTITION, "_day"]
#: Folders of the stored tables.
PLACE = ["_month", "_share"]
MONTH_DAYS, SHARES = 32, 8


def clean_table_schema(spark: SparkSession) -> StructType:
    """Schema of the stored table: bar columns, and each row's instrument and day."""
    empty = normalise_bars(spark.createDataFrame([], "series_id string"))
    return StructType([*empty.schema.fields, StructField(PARTITION, StringType()), StructField("_day", LongType())])


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored clean bar table, typed as written (no partition type guessing)."""
    schema = clean_table_schema(spark)
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a table stored at ``path``.

    A table stored as a folder of files is watched as it is; a table stored
    as one file is watched through its parent folder, filtered to its name.
    """
    status = _status(spark, path)
    if status is not None and not status.isDirectory():
        parent, _, name = path.rstrip("/").rpartition("/")
        return parent, name
    return path, None


def merge_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert one micro-batch of raw rows into the clean table (idempotent);
    return the new content of the days that it touched."""
    raw = normalise_bars(batch)
    quarantine_bars(raw).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    new = clean_bars(raw, keep_day=True).withColumn(PARTITION, partition_key(F.col("series_id")))
    if table_exists(spark, table_path):
        touched = new.select(*PARTITIONS).distinct()
        old = read_clean_table(spark, table_path).join(touched, PARTITIONS, "left_semi")
        merged = clean_bars(new.drop(*PARTITIONS).unionByName(old.drop(*PARTITIONS)), keep_day=True)
        merged = merged.withColumn(PARTITION, partition_key(F.col("series_id")))
    else:
        merged = new
    # Cut the lineage so the overwrite does not read the partitions it replaces.
    merged = checkpointer(spark)(merged.select(*BAR_COLUMNS, *PARTITIONS))
    replace_days(merged, table_path)
    return merged


def replace_days(rows: DataFrame, table_path: str) -> None:
    """Put ``rows``, a stored table, in the place of the stored rows of the same
    instruments and days."""
    spark = rows.sparkSession
    month = F.floor(F.col("_day") / MONTH_DAYS).cast("long")
    placed = rows.withColumns({"_month": month, "_share": F.pmod(F.xxhash64(PARTITION), F.lit(SHARES)).cast("long")})
    if table_exists(spark, table_path):
        stored = spark.read.schema(placed.schema).parquet(table_path)
        others = stored.join(F.broadcast(placed.select(*PLACE).distinct()), PLACE, "left_semi")
        others = others.join(rows.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti")
        placed = checkpointer(spark)(placed.unionByName(others))
    order = [*PLACE, *PARTITIONS]
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PLACE).parquet(table_path)


def start_ingest(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    follow: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest stream from a folder (or file pattern) of raw Parquet bars.

    ``follow`` is called after each batch with the rows of the days that
    it touched and the batch's number; a batch that fails is repeated as a whole.
    """
    schema = spark.read.parquet(source_path).schema
    folder, name_filter = stream_source(spark, source_path)
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)

    def take(batch: DataFrame, batch_id: int) -> None:
        touched = merge_batch(spark, batch, batch_id, table_path, quarantine_path)
        if follow:
            follow(touched, batch_id)

    writer = (
        stream.writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"ingest_bars_{abs(hash(table_path))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean bar table as the batch job returns it."""
    return read_clean_table(spark, table_path).select(*BAR_COLUMNS).where(F.col("ts").isNotNull())
