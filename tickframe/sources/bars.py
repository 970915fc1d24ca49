"""Raw price bars: reading by name, validation, repeats and corrections.

A raw feed delivers OHLCV bars out of order, with exact repeats, invalid rows
and later corrections of the same (series_id, ts). The clean bar table keeps,
per key, the valid row that arrived last. All steps are hash aggregations or
windows keyed by (series_id, day), so no instrument is ever processed by a
single task and the result does not depend on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import epoch_micros, nan_to_null
from tickframe.sources.catalog import read_table

KEY = ["series_id", "ts"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume_base", "volume_quote"]
BAR_COLUMNS = [*KEY, *VALUE_COLUMNS, "source", "ingested_at"]
DAY_MICROS = 86_400_000_000

_TYPES = {
    "series_id": "string",
    "ts": "timestamp_ntz",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume_base": "double",
    "volume_quote": "double",
    "source": "string",
    "ingested_at": "timestamp_ntz",
}


def normalise_bars(df: DataFrame) -> DataFrame:
    """Select the bar columns by name, cast them and turn NaN into null.

    Columns missing from the input (``source``, ``ingested_at`` in a plain
    CSV export) are filled with nulls; extra columns such as free-text notes
    are dropped before anything is shuffled.
    """
    cols = []
    for name in BAR_COLUMNS:
        if name in df.columns:
            c = F.col(name).cast(_TYPES[name])
        else:
            c = F.lit(None).cast(_TYPES[name])
        if _TYPES[name] == "double":
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_raw_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``price_bars`` table of a folder, normalised (see normalise_bars)."""
    return normalise_bars(read_table(spark, tables_dir, "price_bars"))


def invalid_reason(df: DataFrame | None = None) -> Column:
    """First failing validation rule of a normalised raw row, or null.

    Rules in order: ``null_ts``, ``high_below_low`` (both present), and
    ``negative_volume``.
    """
    return (
        F.when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
        .when(F.col("volume_base") < 0, F.lit("negative_volume"))
    )


def day_bucket(ts: Column | str = "ts", width_micros: int = DAY_MICROS) -> Column:
    if width_micros == DAY_MICROS:
        return F.unix_date((F.col(ts) if isinstance(ts, str) else ts).cast("date")).cast("long")
    return F.floor(epoch_micros(ts) / F.lit(width_micros)).cast("long")


def valid_versions(raw: DataFrame) -> DataFrame:
    """Distinct valid raw rows, partitioned by (series_id, day).

    Exact repeats collapse here. The explicit repartition is the only shuffle
    of the raw rows: both the per-key de-duplication and the row numbering
    downstream reuse it.
    """
    return _valid_by_day(raw).dropDuplicates([*BAR_COLUMNS, "_day"])


def _valid_by_day(raw: DataFrame) -> DataFrame:
    return raw.where(invalid_reason().isNull()).withColumn("_day", day_bucket()).repartition("series_id", "_day")


# Latest arrival wins; ties prefer the larger close, then the larger base
# volume (nulls rank lowest); the remaining fields only make the choice
# deterministic between otherwise identical candidates.
_WINNER = ["ingested_at", "close", "volume_base", "open", "high", "low", "volume_quote", "source"]


def _winner_struct() -> Column:
    return F.struct(*map(F.col, _WINNER))


def clean_bars(raw: DataFrame, keep_day: bool = False) -> DataFrame:
    """One row per valid (series_id, ts): the version that arrived last.

    Struct ordering compares field by field with nulls lowest, so ``max``
    implements the tie rules. The aggregation is keyed by (series_id, day,
    ts) over data already partitioned by (series_id, day), so it adds no
    shuffle and leaves the rows clustered for the windows that follow. Exact
    repeats need no step of their own: they cannot change a maximum.
    ``raw`` may lack ``volume_quote`` and ``source``; so does the result then.
    """
    win = _valid_by_day(raw).groupBy("series_id", "_day", "ts").agg(
        F.max(F.struct(*[F.col(c) for c in _WINNER if c in raw.columns])).alias("_w")
    )
    out = win.select("series_id", "ts", *[F.col(f"_w.{c}").alias(c) for c in BAR_COLUMNS[2:] if c in raw.columns], "_day")
    return out if keep_day else out.drop("_day")


def quarantine_bars(raw: DataFrame) -> DataFrame:
    """Distinct invalid raw rows with the first failing rule as ``reason``."""
    flagged = raw.withColumn("reason", invalid_reason())
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(BAR_COLUMNS).select(
        *BAR_COLUMNS, "reason"
    )


def bar_corrections(raw: DataFrame) -> DataFrame:
    """Keys delivered in two or more distinct valid versions.

    The first version is the earliest arrival (ties: smaller close, nulls
    last); the last version is the one the clean table keeps.
    """
    versions = valid_versions(raw)
    first_key = F.struct(
        F.col("ingested_at"),
        F.col("close").isNull(),
        F.col("close"),
    )
    agg = versions.groupBy("series_id", "_day", "ts").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct(first_key.alias("k"), F.col("close").alias("c"))).alias("_first"),
        F.max(_winner_struct()).alias("_last"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "series_id",
        "ts",
        "n_versions",
        F.col("_first.k.ingested_at").alias("first_ingested_at"),
        F.col("_first.c").alias("first_close"),
        F.col("_last.ingested_at").alias("last_ingested_at"),
        F.col("_last.close").alias("last_close"),
        (F.col("_last.close") - F.col("_first.c")).alias("close_change"),
    )


def bar_quality_report(raw_with_note: DataFrame) -> DataFrame:
    """Delivery profile per instrument of a raw, normalised bar table.

    Two aggregations: one per (series_id, ts) over distinct raw rows, one
    per series_id over its outcome; both are hash aggregations with map-side
    combining, so a hot instrument costs no more than its share of rows.
    """
    raw = raw_with_note
    per_series_raw = raw.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("ts").isNull()).alias("null_ts_rows"),
        F.count_if(invalid_reason().isNotNull()).alias("invalid_rows"),
    )
    distinct_rows = raw.dropDuplicates()
    distinct_counts = distinct_rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_distinct_rows")
    )
    valid = distinct_rows.where(invalid_reason().isNull())
    per_key = valid.groupBy("series_id", "ts").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max(_winner_struct()).alias("_w"),
    )
    per_series_clean = per_key.groupBy("series_id").agg(
        F.count_if(F.col("_versions") >= 2).alias("corrected_bars"),
        F.count(F.lit(1)).alias("clean_bars"),
        F.count_if(F.col("_w.close").isNull()).alias("null_close_bars"),
        F.count_if(F.col("_w.close") == 0).alias("zero_close_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    out = per_series_raw.join(distinct_counts, "series_id", "left").join(
        per_series_clean, "series_id", "left"
    )
    return out.select(
        "series_id",
        "raw_rows",
        (F.col("raw_rows") - F.col("_distinct_rows")).alias("repeat_rows"),
        "null_ts_rows",
        "invalid_rows",
        F.coalesce("corrected_bars", F.lit(0)).cast("long").alias("corrected_bars"),
        F.coalesce("clean_bars", F.lit(0)).cast("long").alias("clean_bars"),
        F.coalesce("null_close_bars", F.lit(0)).cast("long").alias("null_close_bars"),
        F.coalesce("zero_close_bars", F.lit(0)).cast("long").alias("zero_close_bars"),
        "first_ts",
        "last_ts",
    )


def null_check(raw: DataFrame) -> DataFrame:
    """Missing values (null or NaN) per bar column over all raw rows."""
    names = ["ts", *VALUE_COLUMNS]
    counts = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in names]
    )
    long = counts.unpivot([], names, "column_name", "null_count")
    return long.select(
        F.lower("column_name").alias("column_name"),
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("null_count") > 0).alias("any_null"),
    )
