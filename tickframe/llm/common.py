"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.config import new_work_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """A copy of ``df`` as a written table in the shared folder: later steps
    neither repeat its work nor lose it with an executor."""
    spark = df.sparkSession
    path = new_work_path(spark, "corpus")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def annotate(
    df: DataFrame,
    text_col: str,
    result: T.StructType,
    make: Callable[[], Callable[[list[bytes | None]], list[pa.Array]]],
    step_bytes: int = 2 << 20,
    keep: list[str] | None = None,
) -> DataFrame:
    """Run a batch function over a text column; return ``row`` and ``result``.

    ``row`` is a struct of all columns of ``df``, or of those in ``keep``, so
    no name can clash.
    ``make`` runs once per task and gives the function from a list of UTF-8
    texts (null: None) to the arrays of ``result``'s fields. It is called
    with about ``step_bytes`` of text at a time.
    """
    kept = [f for f in df.schema if keep is None or f.name in keep]
    schema = T.StructType([T.StructField("row", T.StructType(kept)), T.StructField("result", result)])
    names = [f.name for f in result]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field(rows.type.get_field_index(text_col)).cast(pa.binary())
            if keep is not None:
                own = [f.name for f in kept]
                rows = pa.StructArray.from_arrays([rows.field(rows.type.get_field_index(c)) for c in own], own)
            step = max(1, int(len(batch) * step_bytes / max(1, texts.nbytes)))
            for at in range(0, len(batch), step):
                some = texts[at : at + step].to_pylist()
                found = pa.StructArray.from_arrays(apply(some), names)
                yield pa.RecordBatch.from_arrays([rows[at : at + step], found], ["row", "result"])

    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")).mapInArrow(run, schema)
