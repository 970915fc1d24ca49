"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame. ``run`` writes the result of each step as Parquet in the
shared folder and hands the written table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm import decontaminate, near_dedup, packing, pii, toxicity
from tickframe.llm.common import read_table, store

STAGES = [
    ("drop_toxic", toxicity.drop_toxic),
    ("keep_one_of_each_group", near_dedup.keep_one_of_each_group),
    ("drop_contaminated", decontaminate.drop_contaminated),
    ("with_surrogates", pii.with_surrogates),
    ("pack_kept", packing.pack_kept),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of the documents that all steps keep."""
    docs = read_table(spark, tables_dir, "documents")
    for _, step in STAGES:
        docs = store(step(spark, docs, tables_dir))
    return docs
