"""Steps that several passes read are worked out once."""

import pytest

from tickframe.plans import features
from tickframe.sources.bars import clean_bars, normalise_bars


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def folder(spark, tmp_path):
    rows = "series_id string, ts timestamp_ntz, close double"
    spark.createDataFrame([], rows).write.parquet(f"{tmp_path}/price_bars.parquet")
    return str(tmp_path)


def test_clean_bars_take_one_aggregation(spark, capsys):
    bars = normalise_bars(spark.createDataFrame([], "series_id string, ts timestamp_ntz, close double"))
    plan = _plan(clean_bars(bars), capsys)
    assert sum("Aggregate" in line for line in plan.splitlines()) == 2  # partial and final


def test_histograms_read_a_stored_feature_table(spark, folder, capsys):
    assert "FlatMap" not in _plan(features.feature_histograms(spark, folder), capsys)
