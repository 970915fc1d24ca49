"""Price bars from the CSV exports of exchanges.

Exports of different times and exchanges order their columns differently and
hold further ones. Spark's reader takes the columns of all files by position, so
the files are first grouped by their header line, and each group is read with
its own layout.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import nan_to_null

#: Header names of an export and the columns that they feed.
HEADERS = {
    "series_id": "series_id",
    "date": "ts",
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "Volume BTC": "volume_base",
    "Volume USD": "volume_quote",
}


def header_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files under ``path`` by their first line."""
    first = F.col("_metadata.file_block_start") == 0
    lines = spark.read.text(path).where(first).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line")
    )
    found: dict[str, list[str]] = {}
    for file, line in lines.groupBy("file").agg(F.min_by("value", "line")).collect():
        found.setdefault(line, []).append(file)
    return found


def read_exports(spark: SparkSession, path: str, series_id: str | None = None) -> DataFrame:
    """``series_id``, ``ts``, prices and volumes of all CSV files under ``path``.

    Columns are found by their header names. Quoted fields may hold commas,
    doubled quotes and line breaks, so each file is read by one task: export a
    long history as many files. Fields without a number become null. Times are
    wall-clock times, whatever the session's time zone. Files that hold one
    instrument without naming it get the given ``series_id``.
    """
    tables = []
    for line, files in sorted(header_lines(spark, path).items()):
        names = next(csv.reader([line.lstrip("﻿")]))
        wanted = {h: c for h, c in HEADERS.items() if h != "series_id" or series_id is None}
        if missing := [h for h in wanted if h not in names]:
            raise ValueError(f"{files[0]} lacks the columns {missing}")
        raw = spark.read.csv(
            files, schema=", ".join(f"c{i} string" for i in range(len(names))), header=True, multiLine=True, quote='"', escape='"'
        )
        field = {c: F.col(f"c{names.index(h)}") for h, c in wanted.items()}
        key = F.coalesce(field["series_id"], F.lit("")) if series_id is None else F.lit(series_id)
        numbers = [nan_to_null(field[c].try_cast("double")).alias(c) for c in list(HEADERS.values())[2:]]
        tables.append(raw.select(key.alias("series_id"), field["ts"].try_cast("timestamp_ntz").alias("ts"), *numbers))
    if not tables:
        raise FileNotFoundError(f"no CSV files under {path}")
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out
