"""Classifier jobs: per-instrument models, cross-validation, tuning, persistence.

Training and validation rows come from the seeded 80/20 split of the feature
table; features are the 21 feature columns and the label is ``signal``.
Every model is fitted separately per instrument, on all training rows or a
sample of about ``FIT_ROWS`` of them. Cross-validation uses the ten hash-ordered
folds of the training rows, and all (instrument, fold, model) fits run as one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.config import checkpointer, new_work_path
from tickframe.functions.columns import epoch_micros
from tickframe.operators import classifiers as C
from tickframe.operators import sampled_models as M
from tickframe.operators.indicators import FEATURE_COLUMNS
from tickframe.operators.neighbours import nearest_rows, vote
from tickframe.plans.experiments import rank_candidates
from tickframe.plans.splits import DEFAULT_SEED, apply_scaling, labelled_split, scaling_stats
from tickframe.sources.published import publish, published_versions, read_published, table_home

KEYS = ["series_id"]
FEATURES = FEATURE_COLUMNS
OUT = ["series_id", "ts", "label", "prediction"]


def _prepared(spark: SparkSession, tables_dir: str, scaled: bool = False) -> tuple[DataFrame, DataFrame]:
    return prepare(labelled_split(spark, tables_dir), scaled)


def prepare(labelled: DataFrame, scaled: bool = False) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows, stored once for all fits."""
    rows = labelled.select("series_id", "ts", "label", "split", "fold", "group_size", "n_validation", *FEATURES)
    if scaled:
        stats = scaling_stats(rows.where(F.col("split") == "train"), KEYS, FEATURES)
        rows = apply_scaling(rows, stats, KEYS, FEATURES)
    rows = checkpointer(rows.sparkSession)(rows)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation")


def _sample(train: DataFrame) -> DataFrame:
    return M.fit_sample(train, F.col("group_size") - F.col("n_validation"), ["series_id", "ts"])


def _validate(spark: SparkSession, tables_dir: str, model: M.Model) -> DataFrame:
    """Predictions of one model per instrument on the validation rows."""
    train, valid = _prepared(spark, tables_dir)
    models = {"model": model}
    fitted = M.fit_models(_sample(train), KEYS, FEATURES, models)
    return M.score_models(fitted, valid, KEYS, FEATURES, models, ["ts", "label"]).select(*OUT)


def gaussian_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian naive Bayes per instrument on the validation rows."""
    train, valid = _prepared(spark, tables_dir)
    return C.gaussian_nb(train, valid, KEYS, FEATURES).select(*OUT, "prob_buy")


def linear_discriminant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear discriminant analysis per instrument on the validation rows."""
    train, valid = _prepared(spark, tables_dir)
    return C.linear_discriminant(train, valid, KEYS, FEATURES).select(*OUT)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) per instrument on unscaled features."""
    return _validate(spark, tables_dir, M.logistic())


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deep Gini tree per instrument."""
    return _validate(spark, tables_dir, M.single_tree())


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 bootstrapped deep Gini trees per instrument."""
    return _validate(spark, tables_dir, M.forest())


def gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 depth-3 boosted trees, step 0.1, logistic loss, per instrument."""
    return _validate(spark, tables_dir, M.boosted_trees())


def mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hidden layer of 100 units on standardised features, per instrument."""
    return _validate(spark, tables_dir, M.network())


def adaboost(spark: SparkSession, tables_dir: str, rounds: int = 50) -> DataFrame:
    """Discrete SAMME boosting of 50 stumps per instrument."""
    return _validate(spark, tables_dir, M.boosted_stumps(rounds))


def _nearest_votes(rows: DataFrame, known: Column, asked: Column, apart: str | None = None) -> DataFrame:
    """Asked rows with ``prediction``, the vote of their five nearest known rows.
    Closes and volumes have by far the greatest spread among unscaled features."""
    rows = rows.withColumns({"place": epoch_micros("ts"), "known": known, "asked": asked})
    near = nearest_rows(rows, KEYS, FEATURES, ["close", "volume_base"], apart=apart)
    return rows.join(near.select(*KEYS, "place", vote(F.col("near")).alias("prediction")), [*KEYS, "place"])


def knn_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote of the five nearest training rows, ties by earlier bars, over
    unscaled features. An instrument without training rows gives no rows."""
    rows = labelled_split(spark, tables_dir)
    return _nearest_votes(rows, F.col("split") == "train", F.col("split") == "validation").select(*OUT)


# --------------------------------------------------------------------------
# The tuned forest: fit, save, reload, score
# --------------------------------------------------------------------------

SIGNAL_MODEL = {"signal_forest": M.forest(80, 10, "entropy")}
LABEL_RULE = "sma_10_gt_sma_60"
#: Saved models: one row for each instrument, with what it was fitted on.
SAVED = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("state", T.BinaryType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("seed", T.IntegerType()),
        T.StructField("label_rule", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("rows_hash", T.StringType()),
    ]
)


def fitted_on(train: DataFrame) -> DataFrame:
    """Count and content hash of each instrument's training rows."""
    row = F.xxhash64("ts", "label", *FEATURES).cast("decimal(38,0)")
    return train.groupBy("series_id").agg(F.count("*").alias("n_rows"), F.sum(row).cast("string").alias("rows_hash"))


def fit_signal_models(train: DataFrame) -> DataFrame:
    """The tuned forest of every instrument, fitted in one job, as ``SAVED`` rows."""
    facts = {"features": F.array(*map(F.lit, FEATURES)), "seed": F.lit(DEFAULT_SEED), "label_rule": F.lit(LABEL_RULE)}
    fitted = M.fit_models(_sample(train), KEYS, FEATURES, SIGNAL_MODEL).withColumns(facts)
    return checkpointer(train.sparkSession)(fitted.join(fitted_on(train), KEYS).select(*SAVED.names))


def save_models(models: DataFrame, path: str) -> DataFrame:
    return publish(models, path, "series_id", [])


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """The models saved last; FileNotFoundError if there are none, and ValueError
    if they expect other features."""
    models = read_published(spark, path, SAVED)
    if models.where(F.col("features") != F.array(*map(F.lit, FEATURES))).limit(1).count():
        raise ValueError(f"the models under {path} were fitted on other features")
    return models


def score_rows(models: DataFrame, rows: DataFrame) -> DataFrame:
    known = models.select("series_id", "model_name", "state")
    return M.score_models(known, rows, KEYS, FEATURES, SIGNAL_MODEL, ["ts", "label"]).select(*OUT)


def train_signal_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the 80-tree entropy forest per instrument; score validation rows."""
    train, valid = _prepared(spark, tables_dir)
    return score_rows(save_models(fit_signal_models(train), table_home(spark, tables_dir, "signal_models")), valid)


def score_with_saved_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Score every feature row with the saved forest of its instrument.

    Models saved under a given ``path`` are taken as they are. By default they
    are those of ``train_signal_model``, which are fitted anew if there are none
    or if the training rows have changed since.
    """
    train, valid = _prepared(spark, tables_dir)
    if path is None:
        path = table_home(spark, tables_dir, "signal_models")
        facts = ["series_id", "n_rows", "rows_hash"]
        now = fitted_on(train).select(*facts)
        if not published_versions(spark, path) or now.exceptAll(load_models(spark, path).select(*facts)).limit(1).count():
            save_models(fit_signal_models(train), path)
    return score_rows(load_models(spark, path), train.unionByName(valid))


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of each fitted forest next to those of its saved-and-loaded copy."""
    train, valid = _prepared(spark, tables_dir)
    models = fit_signal_models(train)
    path = new_work_path(spark, "reload_check")
    save_models(models, path)
    fitted = score_rows(models, valid).select("series_id", "ts", F.col("prediction").alias("prediction_fitted"))
    loaded = score_rows(load_models(spark, path), valid).select("series_id", "ts", F.col("prediction").alias("prediction_loaded"))
    return fitted.join(loaded, ["series_id", "ts"])


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance (percent) of each feature in each instrument's forest."""
    train, _ = _prepared(spark, tables_dir)
    return M.importances(fit_signal_models(train), KEYS, FEATURES)


# --------------------------------------------------------------------------
# Cross-validation, model comparison and grid search
# --------------------------------------------------------------------------


def fold_scores(pred: DataFrame) -> DataFrame:
    """``n_test`` and accuracy (``score``) per instrument, model and fold."""
    return pred.groupBy("series_id", "model_name", "fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("score"),
    )


def _cross_validated(train: DataFrame, models: dict[str, M.Model]) -> DataFrame:
    sized = train.withColumn("group_size", F.col("group_size") - F.col("n_validation"))
    return M.fold_accuracy(sized, KEYS, FEATURES, models, ["series_id", "ts"])


def cross_validate(spark: SparkSession, tables_dir: str, model: M.Model | None = None) -> DataFrame:
    """Ten-fold accuracy of one classifier (default: the library-default forest)."""
    train, _ = _prepared(spark, tables_dir)
    return _cross_validated(train, {"model": model or M.forest()}).drop("model_name")


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold accuracy of the nine classifier families on identical folds, as a
    written table."""
    return compare_on(_prepared(spark, tables_dir)[0])


def compare_on(train: DataFrame) -> DataFrame:
    scores = _cross_validated(train, {
        "LR": M.logistic(), "CART": M.single_tree(), "NN": M.network(),
        "AB": M.boosted_stumps(), "GBM": M.boosted_trees(), "RF": M.forest(),
        "NB": M.gaussian_bayes(), "LDA": M.discriminant()})
    near = _nearest_votes(train, F.lit(True), F.lit(True), apart="fold")
    scores = scores.unionByName(fold_scores(near.withColumn("model_name", F.lit("KNN"))))
    return checkpointer(train.sparkSession)(scores.select("series_id", "model_name", "fold", "n_test", "score"))


GRID = [(crit, depth, trees) for crit in ("gini", "entropy") for depth in (5, 10) for trees in (20, 80)]


def tune_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search of the forest by ten-fold accuracy; the best candidate of
    each instrument is refitted on its training rows and stored."""
    return tune_on(_prepared(spark, tables_dir, scaled=True)[0])


def tune_on(train: DataFrame) -> DataFrame:
    spark = train.sparkSession
    models = {f"{crit},{depth},{trees}": M.forest(trees, depth, crit) for crit, depth, trees in GRID}
    part = F.split("model_name", ",")
    sizes = {crit: {f"{c},{depth},{trees}": (trees, depth) for c, depth, trees in GRID if c == crit} for crit, *_ in GRID}
    families = {crit: M.forests(own, crit) for crit, own in sizes.items()}
    summary = _cross_validated(train, families).groupBy("series_id", "model_name").agg(
        F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("std_score")).select(
        "series_id", "model_name", part[0].alias("criterion"), part[1].cast("int").alias("max_depth"),
        part[2].cast("int").alias("n_trees"), "mean_score", "std_score")
    ranked = checkpointer(spark)(rank_candidates(summary, KEYS))
    best = ranked.where("is_best").select("series_id", "model_name")
    M.fit_models(_sample(train), KEYS, FEATURES, models, best).write.parquet(new_work_path(spark, "tuned_forest"))
    return ranked.drop("model_name")
