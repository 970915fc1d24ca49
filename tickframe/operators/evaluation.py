"""Classification metrics from (group..., label, prediction) rows.

Everything reduces to one grouped count of (label, prediction) pairs, so the
metrics cost a single map-side-combined aggregation over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Zero-filled counts per (keys..., actual, predicted).

    The label set of a group is the union of the labels and predictions seen
    in it; every ordered pair of that set gets a row.
    """
    counts = scored.groupBy(*keys, F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    values = counts.select(*keys, F.explode(F.array("actual", "predicted")).alias("v"))
    labels = values.groupBy(*keys).agg(F.array_sort(F.collect_set("v")).alias("_set"))
    pairs = labels.select(
        *keys, F.explode("_set").alias("actual"), F.col("_set")
    ).select(*keys, "actual", F.explode("_set").alias("predicted"))
    out = pairs.join(counts, [*keys, "actual", "predicted"], "left")
    return out.select(*keys, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _div0(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted rows."""
    per_class_actual = confusion.groupBy(*keys, F.col("actual").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
    )
    per_class_pred = confusion.groupBy(*keys, F.col("predicted").alias("cls")).agg(
        F.sum("n").alias("predicted_n")
    )
    cls = per_class_actual.join(per_class_pred, [*keys, "cls"], "full")
    cls = cls.select(
        *keys,
        "cls",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted_n", F.lit(0)).alias("predicted_n"),
    )
    p = _div0(F.col("tp"), F.col("predicted_n"))
    r = _div0(F.col("tp"), F.col("support"))
    cls = cls.withColumns({"precision": p, "recall": r})
    cls = cls.withColumn(
        "f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    class_rows = cls.select(
        *keys,
        F.format_number(F.col("cls"), 1).alias("row_name"),
        "precision",
        "recall",
        "f1",
        "support",
    )
    tot = cls.groupBy(*keys).agg(
        F.sum("support").alias("total"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    total = F.col("total").cast("long")
    acc = tot.select(
        *keys,
        F.lit("accuracy").alias("row_name"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        _div0(F.col("correct"), F.col("total")).alias("f1"),
        total.alias("support"),
    )
    macro = tot.select(*keys, F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), total.alias("support"))
    weighted = tot.select(
        *keys,
        F.lit("weighted avg").alias("row_name"),
        _div0(F.col("wp"), F.col("total")).alias("precision"),
        _div0(F.col("wr"), F.col("total")).alias("recall"),
        _div0(F.col("wf"), F.col("total")).alias("f1"),
        total.alias("support"),
    )
    return class_rows.unionByName(acc).unionByName(macro).unionByName(weighted)


def summary_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, accuracy, mean squared error and per-class precision/recall."""
    y, p = F.col("label"), F.col("prediction")
    g = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.avg(F.pow(y - p, 2)).alias("mse"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("_tp1"),
        F.count_if(p == 1.0).alias("_p1"),
        F.count_if(y == 1.0).alias("_a1"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("_tp0"),
        F.count_if(p == 0.0).alias("_p0"),
        F.count_if(y == 0.0).alias("_a0"),
    )
    return g.select(
        *keys,
        "n_rows",
        "accuracy",
        "mse",
        _div0(F.col("_tp1"), F.col("_p1")).alias("buy_precision"),
        _div0(F.col("_tp1"), F.col("_a1")).alias("buy_recall"),
        _div0(F.col("_tp0"), F.col("_p0")).alias("sell_precision"),
        _div0(F.col("_tp0"), F.col("_a0")).alias("sell_recall"),
    )
