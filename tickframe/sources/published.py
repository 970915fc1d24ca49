"""Tables that jobs write whole and publish in one step.

A table is a folder of versions. A run writes a new version beside the others
and then publishes it by creating one empty file whose name says which it is.
Readers take the version published last, so they see either the earlier table or
the new one, whole, and partitions that vanished from the input are gone. A
run that fails publishes nothing, and a rerun gives the same rows again.

Earlier versions stay for readers that still use them; remove them by your own
retention rules.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickframe.config import work_root

PARTITION = "_partition"


def table_home(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the jobs over a folder of tables keep the table ``name``."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/tables/source={source}/{name}"


def partition_key(key: Column) -> Column:
    """A folder name for any key. Empty and null keys stay apart, and so do keys
    that are too long for a folder name."""
    text = key.cast("string")
    return F.when(text.isNull(), "null").when(F.octet_length(text) > 60, F.concat(F.lit("hash-"), F.sha2(text, 256))).otherwise(
        F.concat(F.lit("key-"), text)
    )


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the published versions, in order."""
    files, folder = _folder(spark, f"{path}/published")
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The version published last."""
    versions = published_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table is published under {path}")
    stored = StructType([*schema.fields, StructField(PARTITION, StringType())])
    return spark.read.schema(stored).parquet(f"{path}/versions/{versions[-1]}").select(*schema.names)


def publish(table: DataFrame, path: str, key: str, order: list[str]) -> DataFrame:
    """Write ``table``, partitioned by ``key`` and sorted by ``order`` in each
    file, publish it under ``path`` and return the stored table.

    Rows are dealt by ranges of (key, order), so a key with very many rows is
    written by many tasks and a small one into few files.
    """
    spark = table.sparkSession
    number = len(published_versions(spark, path)) + 1
    version = f"{number:08d}-{uuid.uuid4().hex}"
    keyed = table.withColumn(PARTITION, partition_key(F.col(key)))
    sort = [PARTITION, *order]
    keyed.repartitionByRange(*sort).sortWithinPartitions(*sort).write.partitionBy(PARTITION).parquet(f"{path}/versions/{version}")
    files, mark = _folder(spark, f"{path}/published/{version}")
    files.create(mark, False).close()
    return read_published(spark, path, table.schema)
