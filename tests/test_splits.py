"""The labelled split and what is fitted on it."""

import numpy as np
from pyspark.sql import functions as F

from tickframe.operators import classifiers, sampled_models
from tickframe.plans import splits
from tickframe.plans.features import stored_feature_table


def test_rows_are_labelled_where_they_lie(spark, tiny_dir, capsys):
    features = stored_feature_table(spark, tiny_dir)
    short = features.where(F.col("series_id") == features.first()["series_id"]).limit(4).withColumn("series_id", F.lit("short"))
    features = features.unionByName(short)
    ranked = splits.assign_folds(splits.assign_split(features))
    columns = ["series_id", "ts", "close", "split", "fold", "group_size", "n_validation"]
    labelled = splits.label_rows(features)
    assert sorted(map(str, labelled.select(columns).collect())) == sorted(map(str, ranked.select(columns).collect()))
    labelled.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_discriminant_shuffles_one_matrix_per_task(spark, capsys):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + x[:, 1] > 0.2).astype(float)
    rows = [(g, *map(float, v), float(c) if g == "a" else 1.0) for g in "ab" for v, c in zip(x, y, strict=True)]
    df = spark.createDataFrame(rows, "g string, p double, q double, r double, label double").repartition(3)
    found = classifiers.linear_discriminant(df, df, ["g"], ["p", "q", "r"])
    own = found.where("g = 'a'").toPandas()
    state = sampled_models.discriminant().fit(x, y, rng)
    assert ((own["prediction"] == 1) == sampled_models.discriminant().predict(state, own[["p", "q", "r"]].to_numpy())).all()
    assert (own["prediction"] == own["label"]).mean() > 0.9
    assert found.where("g = 'b' AND prediction != 1").count() == 0
    found.explain()
    assert "covar" not in capsys.readouterr().out
