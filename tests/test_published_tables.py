"""Written tables: whole versions, published in one step, the same on a rerun."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import compare
from tickframe.plans import evaluation, features, indicators
from tickframe.sources.published import publish, published_versions, read_published, table_home


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_replace_each_other_whole(spark, tmp_path):
    path = str(tmp_path / "table")
    keys = ["a", "", None, "A", "a/b=c", "x" * 300, "é\n"]
    table = spark.createDataFrame([(k, i) for i, k in enumerate(keys * 3)], "k string, v long")
    assert _rows(publish(table, path, "k", ["v"])) == _rows(table)
    fewer = table.where("k = 'a' OR v > 18")  # most partitions vanish
    earlier = read_published(spark, path, table.schema)
    assert _rows(publish(fewer, path, "k", ["v"])) == _rows(fewer)
    assert _rows(earlier) == _rows(table)  # its readers keep the version they began with
    assert len(published_versions(spark, path)) == 2


def test_failed_run_publishes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    table = spark.createDataFrame([("a", 1)], "k string, v long")
    publish(table, path, "k", ["v"])
    with pytest.raises(PySparkException):
        publish(table.select("k", F.raise_error(F.lit("stop")).cast("long").alias("v")), path, "k", ["v"])
    assert _rows(read_published(spark, path, table.schema)) == [("a", 1)]


@pytest.mark.parametrize(
    "job, name, tables",
    [
        (features.build_feature_table, "features", "sf0.001"),
        (indicators.crossover_backtest, "crossover_backtest", "odd"),
        (evaluation.prediction_backtest, "prediction_backtest", "odd"),
        (evaluation.evaluate_predictions, "run_metrics", "odd"),
    ],
)
def test_rerun_stores_the_same_rows(spark, job, name, tables):
    folder = f"{data_root()}/{tables}"
    first = job(spark, folder).toPandas()
    again = job(spark, folder)
    stored = read_published(spark, table_home(spark, folder, name), again.schema).toPandas()
    assert len(first) and compare(first, again.toPandas()) == [] and compare(first, stored) == []
