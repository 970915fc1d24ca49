"""Strategy results across row blocks, and walks through time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from tickframe.operators.risk import max_drawdowns


def test_drawdown_is_carried_across_blocks(spark):
    # Made-up sums; the third series only falls, from its start at 0.
    rng = np.random.default_rng(1)
    series = {"a": rng.normal(size=97).cumsum(), "b": np.array([3.0]), "c": -np.arange(1.0, 30), "d": np.arange(1.0, 30)}
    rows = [(k, t + 1, float(v) if (t + len(k)) % 7 else None) for k, values in series.items() for t, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "k string, t long, cumulative double")
    want = {}
    for k, g in pd.DataFrame(rows, columns=["k", "t", "v"]).dropna().groupby("k"):
        want[k] = (g.v.cummax().clip(lower=0) - g.v).max()
    for block_rows in (5, 2048):
        assert dict(max_drawdowns(frame, ["k"], block_rows=block_rows).collect()) == want
