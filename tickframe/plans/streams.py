"""Streaming jobs run to completion over a folder's tables.

``stream_ingest_bars`` consumes the whole raw feed with the continuous
ingest job (in available-now mode, so it stops when the input is drained)
and returns the clean bar table it maintained; the same job started
without ``available_now`` keeps the table current as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.config import new_work_path
from tickframe.sources.catalog import table_path
from tickframe.streaming.derived import current_features, refresh_alerts, refresh_features, standing_alerts
from tickframe.streaming.ingest import ingested_table, start_ingest


def stream_ingest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bar table kept by the streaming ingest after the whole feed."""
    root = new_work_path(spark, "stream_ingest")
    query = start_ingest(
        spark,
        table_path(tables_dir, "price_bars"),
        f"{root}/clean_bars",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return ingested_table(spark, f"{root}/clean_bars")


def stream_feature_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table kept by the stream after the whole feed."""
    return current_features(spark, follow_features(spark, table_path(tables_dir, "price_bars"), new_work_path(spark, "stream_features")))


def stream_signal_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label flips that the stream has reported and not taken back after the
    whole feed."""
    return standing_alerts(spark, follow_alerts(spark, table_path(tables_dir, "price_bars"), new_work_path(spark, "stream_alerts")))


def follow_features(spark: SparkSession, feed: str, root: str, **options) -> str:
    """Consume what a feed holds so far and keep features current; return the
    folder of the feature table. Call it again with the same ``root`` to go on."""
    clean, features = f"{root}/clean_bars", f"{root}/features"
    follow = lambda touched, _: refresh_features(spark, clean, features, touched)
    start_ingest(spark, feed, clean, f"{root}/quarantine", f"{root}/checkpoint", follow=follow, **options).awaitTermination()
    return features


def follow_alerts(spark: SparkSession, feed: str, root: str, **options) -> str:
    """As ``follow_features``, for alerts; return the folder of their log."""
    clean, log = f"{root}/clean_bars", f"{root}/alerts"
    follow = lambda touched, batch: refresh_alerts(spark, clean, f"{root}/labels", log, touched, batch)
    start_ingest(spark, feed, clean, f"{root}/quarantine", f"{root}/checkpoint", follow=follow, **options).awaitTermination()
    return log
