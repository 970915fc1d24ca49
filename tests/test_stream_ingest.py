"""Streams end at the tables of the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tests.conftest import data_root
from tests.oracle import compare
from tickframe.plans import streams
from tickframe.plans.features import feature_rows
from tickframe.plans.indicators import signal_change_events
from tickframe.streaming import derived
from tickframe.streaming.derived import standing_alerts
from tickframe.streaming.ingest import SHARES, replace_days


def _split_feed(odd_dir: str, folder: str, parts: int) -> list[str]:
    """Write the raw bars as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(os.path.join(odd_dir, "price_bars.parquet"))
    order = table.column("ingested_at").to_pandas().sort_values(kind="stable").index.to_numpy()
    table = table.take(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _in_two_runs(odd_dir: str, run) -> str:
    """Call ``run`` with a feed that holds half of the files, then with all."""
    work = tempfile.mkdtemp(prefix="stream-derived-")
    feed, staged = os.path.join(work, "feed"), os.path.join(work, "staged")
    os.makedirs(feed)
    os.makedirs(staged)
    files = _split_feed(odd_dir, staged, 4)
    for part in (files[:2], files[2:]):
        for path in part:
            os.link(path, os.path.join(feed, os.path.basename(path)))
        result = run(feed, os.path.join(work, "state"))
    return result


def test_alerts_are_taken_back(spark):
    folder = f"{data_root()}/sf0.001"
    log = _in_two_runs(folder, lambda feed, root: streams.follow_alerts(spark, feed, root, max_files_per_trigger=1))
    got, want = standing_alerts(spark, log).toPandas(), signal_change_events(spark, folder).toPandas()
    assert len(want) and compare(got, want) == []
    assert spark.read.parquet(log).agg({"change": "min"}).first()[0] == -1


def test_features_follow_late_bars(spark):
    folder = f"{data_root()}/sf0.001"
    path = _in_two_runs(folder, lambda feed, root: streams.follow_features(spark, feed, root, max_files_per_trigger=1))
    got, want = derived.current_features(spark, path).toPandas(), feature_rows(spark, folder).toPandas()
    assert len(want) and compare(got, want) == []


def test_only_days_in_reach_change(spark):
    # Made-up bars of 30 days; one day is touched.
    start = dt.datetime(2024, 1, 1)
    rows = [("a", start + dt.timedelta(hours=h), float(h)) for h in range(720)]
    bars = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, close double").selectExpr("*", "'a' _partition", "datediff(ts, '1970-01-01')::long _day")
    seen = []
    derive = lambda b: seen.append(b.count()) or b
    changed = derived.changed_rows(bars, bars.where("ts >= '2024-01-10' AND ts < '2024-01-11'"), 50, derive)
    assert sorted({r.ts.day for r in changed.collect()}) == [10, 11, 12, 13]
    assert seen == [24 * 7]


def test_folders_do_not_grow_with_instruments(spark):
    # Made-up rows: 60 instruments on two days.
    path = tempfile.mkdtemp(prefix="stream-days-")
    rows = spark.range(120).selectExpr("'key-' || id % 60 AS _partition", "id DIV 60 AS _day", "0 AS v")
    replace_days(rows, f"{path}/table")
    replace_days(rows.where("_partition = 'key-7' AND _day = 1").selectExpr("_partition", "_day", "1 AS v"), f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")
    assert (stored.count(), stored.where("v = 1").count()) == (120, 1)
    assert stored.select("_month", "_share").distinct().count() <= SHARES
