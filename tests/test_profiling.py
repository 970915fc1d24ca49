"""Summaries, correlations, drift and latest rows agree with pandas, also in long groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import correlations as correlating
from tickframe.operators.drift import column_drift
from tickframe.plans.features import latest_days


@pytest.mark.parametrize("n", [1, 30, 1000])
def test_latest_days_equal_a_sort(spark, n):
    start = dt.datetime(2024, 1, 1)
    rows = [(s, start + dt.timedelta(minutes=m * step), m) for s, step, size in (("a", 1, 900), ("b", 700, 90), ("c", 1440, 5)) for m in range(size)]
    got = latest_days(spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, v long"), n).toPandas()
    want = pd.DataFrame(rows, columns=["series_id", "ts", "v"]).sort_values("ts").groupby("series_id").tail(n)
    assert sorted(map(tuple, got[["series_id", "v"]].values)) == sorted(map(tuple, want[["series_id", "v"]].values))


def test_correlations_equal_pandas(spark, monkeypatch):
    # Made-up values: two columns move together, one is constant, and one group has a single row.
    monkeypatch.setattr(correlating, "HELD_GROUPS", 2)
    rng = np.random.default_rng(3)
    rows = pd.concat([pd.DataFrame({"g": g, "x": rng.normal(1e6, 1, n)}) for g, n in {"one": 1, "few": 3, "many": 4000}.items()])
    rows = rows.assign(y=rows.x * 2 + rng.normal(size=len(rows)), z=rng.random(len(rows)), flat=0.1)
    columns = ["x", "y", "z", "flat"]
    found = correlating.correlations(spark.createDataFrame(rows).repartition(7), ["g"], columns)
    assert found.where("isnan(corr)").isEmpty()
    got = found.toPandas().set_index(["g", "column_a", "column_b"])["corr"].astype(float)
    assert len(got) == 3 * 16
    for g, own in rows.groupby("g"):
        want = own[columns].corr()
        want.loc["flat"] = want["flat"] = np.nan
        np.testing.assert_allclose(got[g].unstack().loc[columns, columns], want, rtol=1e-7, atol=1e-7)


def test_drift_equals_brute_force(spark):
    # Made-up values; "few" repeats, "up" only grows, "still" never changes.
    rng = np.random.default_rng(5)
    parts = []
    for group, size in {"one": 1, "two": 2, "seven": 7, "long": 3001}.items():
        x = rng.normal(size=size)
        parts.append(pd.DataFrame({"g": group, "row": np.arange(1, size + 1), "group_size": size, "n_earlier": 4 * size // 5, "x": x, "few": np.round(x) * 0.1, "up": np.arange(size) - 1.5, "still": 1e-300}))
    rows, columns = pd.concat(parts), ["x", "few", "up", "still"]
    got = column_drift(spark.createDataFrame(rows), ["g"], columns).toPandas().set_index(["g", "column_name"])
    assert len(got) == 3 * 4
    for (group, column), found in got.iterrows():
        own = rows[rows.g == group]
        a, b = (np.sort(own[column][recent]) for recent in (own.row <= own.n_earlier, own.row > own.n_earlier))
        apart = [abs(np.searchsorted(a, v, "right") / len(a) - np.searchsorted(b, v, "right") / len(b)) for v in own[column]]
        assert (found.n_earlier, found.n_recent) == (len(a), len(b))
        np.testing.assert_allclose([found.earlier_mean, found.recent_mean, found.distance], [a.mean(), b.mean(), max(apart)], rtol=1e-9)
    assert (got.xs("up", level=1).distance == 1).all() and (got.xs("still", level=1).distance == 0).all()
