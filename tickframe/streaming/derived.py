"""Tables derived from the streaming clean bar table, kept current.

After each batch of bars, the rows that may have changed are worked out again,
and no others. A row depends on a limited number of earlier rows: windows end
after at most 202, and the weights of exponential means vanish in double
precision after a known number. So a late or corrected bar is followed for so
many rows, and the work starts so many rows before it. Row counts by day tell
which days these are.

Derived tables hold one row for every bar, so that a day whose results vanish is
still overwritten.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.config import checkpointer
from tickframe.operators.indicators import LABEL_LONG, SPANS, VALUE_COLUMNS, compute_indicators
from tickframe.operators.positions import position_bars
from tickframe.operators.smoothing import wilder_decay
from tickframe.sources.bars import day_bucket
from tickframe.sources.published import partition_key
from tickframe.streaming.ingest import PARTITIONS, read_clean_table, replace_days, table_exists

KEY = ["series_id", "ts"]
FEATURE_GROUPS = {"label", "ma", "ema", "roc", "mom", "rsi", "stoch_d"}
#: Rows after which a bar no longer counts: the slowest weight is 0 as a double.
FEATURE_REACH = math.ceil(745 / -math.log(wilder_decay(max(SPANS)))) + max(SPANS) + 2
LABEL_REACH = LABEL_LONG + 1
ALERT = ["series_id", "ts", "close", "signal", "previous_ts"]


def changed_rows(clean: DataFrame, touched: DataFrame, reach: int, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``derive`` of all days that the ``touched`` ones may have changed.

    ``derive`` takes positioned bars and returns rows with their keys and
    ``changed``, which is false on the days before that it needs, too, but that
    cannot have changed. Those are left out.
    """
    cut = checkpointer(clean.sparkSession)
    by_day = Window.partitionBy(PARTITIONS[0]).orderBy("_day")
    marks = touched.select(*PARTITIONS).distinct().withColumn("_touched", F.lit(True))
    counts = clean.join(marks.select(PARTITIONS[0]).distinct(), PARTITIONS[0], "left_semi").groupBy(*PARTITIONS).count()
    days = counts.withColumn("_end", F.sum("count").over(by_day)).withColumn("_start", F.col("_end") - F.col("count"))
    days = days.join(marks, PARTITIONS, "left")
    whole = Window.partitionBy(PARTITIONS[0])
    first = F.min(F.when(F.col("_touched"), F.col("_start"))).over(whole)
    last = F.max(F.when(F.col("_touched"), F.col("_end"))).over(whole)
    days = days.withColumns({"_first": first, "_last": last}).where(F.col("_start") < F.col("_last") + reach)
    days = cut(days.where(F.col("_end") > F.col("_first") - reach).select(*PARTITIONS, (F.col("_start") >= F.col("_first")).alias("changed")))
    rows = derive(position_bars(clean.join(days, PARTITIONS).drop(PARTITIONS[0]), sized=True)).where("changed").drop("changed")
    return cut(rows.withColumns({PARTITIONS[0]: partition_key(F.col("series_id")), "_day": day_bucket()}))


def refresh_features(spark: SparkSession, clean_path: str, feature_path: str, touched: DataFrame) -> None:
    """Bring the feature table up to date with the touched bars."""

    def derive(bars: DataFrame) -> DataFrame:
        return compute_indicators(bars, FEATURE_GROUPS, keep=[*KEY, *VALUE_COLUMNS, "changed"])

    replace_days(changed_rows(read_clean_table(spark, clean_path), touched, FEATURE_REACH, derive), feature_path)


def current_features(spark: SparkSession, feature_path: str) -> DataFrame:
    """The complete rows of the feature table."""
    values = ", ".join(f"{c} double" for c in VALUE_COLUMNS)
    stored = spark.read.schema(f"series_id string, ts timestamp_ntz, {values}").parquet(feature_path)
    return stored.select(*KEY, *VALUE_COLUMNS).na.drop("any")


def refresh_alerts(spark: SparkSession, clean_path: str, label_path: str, log_path: str, touched: DataFrame, batch_id: int) -> None:
    """Log the label flips that are new after a batch (``change`` 1) and those
    that no longer hold (-1), then bring the labels up to date.

    The log of a batch is written before the labels, and only once: a batch
    repeated after a failure does not repeat its alerts.
    """

    def derive(bars: DataFrame) -> DataFrame:
        flips = (F.col("signal") != F.col("previous_signal")).alias("flips")
        return compute_indicators(bars, {"signal_change"}).select(*ALERT, flips, "changed")

    rows = changed_rows(read_clean_table(spark, clean_path), touched, LABEL_REACH, derive)
    log = f"{log_path}/batch_id={batch_id}"
    if not table_exists(spark, f"{log}/_SUCCESS"):
        changes = rows.where("flips").select(*ALERT, F.lit(1).alias("change"))
        if table_exists(spark, label_path):
            old = spark.read.schema(rows.schema).parquet(label_path).join(rows.select(*PARTITIONS).distinct(), PARTITIONS, "left_semi")
            changes = changes.unionByName(old.where("flips").select(*ALERT, F.lit(-1).alias("change")))
        changes = changes.groupBy(*ALERT).agg(F.sum("change").cast("int").alias("change"))
        changes.where("change != 0").write.mode("overwrite").parquet(log)
    replace_days(rows, label_path)


def standing_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """All alerts that were logged and not taken back."""
    schema = "series_id string, ts timestamp_ntz, close double, signal double, previous_ts timestamp_ntz, change int"
    log = spark.read.schema(schema).parquet(log_path)
    return log.groupBy(*ALERT).agg(F.sum("change").alias("change")).where("change > 0").drop("change")
