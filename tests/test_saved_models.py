"""Saved forests: what they were fitted on, and the run that makes them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tickframe.plans import modelling, models
from tickframe.plans.features import VALUE_COLUMNS, feature_rows
from tickframe.sources.published import published_versions, table_home


def test_models_are_reused_until_their_rows_change(spark, monkeypatch):
    folder = f"{data_root()}/sf0.001"
    path = table_home(spark, folder, "signal_models")
    trained = {(r.series_id, r.ts): r.prediction for r in models.train_signal_model(spark, folder).collect()}
    versions = published_versions(spark, path)
    every = {(r.series_id, r.ts): r.prediction for r in models.score_with_saved_model(spark, folder).collect()}
    assert published_versions(spark, path) == versions
    assert trained and trained == {k: every[k] for k in trained} and len(every) == feature_rows(spark, folder).count()
    other = models.labelled_split(spark, folder).withColumn("close", F.col("close") + 1)
    monkeypatch.setattr(models, "labelled_split", lambda *_: other)
    models.score_with_saved_model(spark, folder).count()
    assert len(published_versions(spark, path)) == len(versions) + 1


def test_loaded_models_predict_as_fitted(spark):
    rows = models.save_and_reload_model(spark, f"{data_root()}/sf0.001").collect()
    assert rows and all(r.prediction_fitted == r.prediction_loaded for r in rows)


def test_absent_models_are_reported_as_absent(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        models.load_models(spark, str(tmp_path))


def test_importances_name_the_telling_feature(spark):
    # Made-up rows: only the close tells the label.
    columns = [((F.col("id") * (7 + i)) % 101).cast("double").alias(c) for i, c in enumerate(models.FEATURES)]
    rows = spark.range(2000).select(F.lit("a").alias("series_id"), *columns).withColumn("label", (F.col("close") > 50).cast("double"))
    rows = rows.unionByName(rows.limit(50).withColumns({"series_id": F.lit("one class"), "label": F.lit(1.0)}))
    fitted = models.M.fit_models(rows, ["series_id"], models.FEATURES, models.SIGNAL_MODEL)
    found = models.M.importances(fitted, ["series_id"], models.FEATURES).toPandas()
    by_series = found.groupby("series_id")["importance"].sum().round(6).to_dict()
    assert by_series == {"a": 100.0, "one class": 0.0}
    assert found.sort_values("importance").iloc[-1]["feature"] == "close" and (found["importance"] >= 0).all()


def test_whole_run_publishes_its_tables(spark, monkeypatch):
    monkeypatch.setattr(models, "GRID", [("gini", 5, 20)])
    folder = f"{data_root()}/sf0.001"
    found = modelling.train_evaluate_backtest(spark, folder).collect()
    assert len(found) == feature_rows(spark, folder).select("series_id").distinct().count() and len(VALUE_COLUMNS) == 22
    assert all(0 <= r.accuracy <= 1 and r.best_model and r.best_forest == "gini 5 20" for r in found)
    assert all(published_versions(spark, table_home(spark, folder, name)) for name in modelling.TABLES)
