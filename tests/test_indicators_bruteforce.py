"""Blocked indicator scans agree with a plain per-series computation.

Short blocks force every series across many blocks, so the halo copies and
the carries between blocks are exercised; pandas over each whole series is
the brute-force answer.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd

from tickframe.operators.indicators import compute_indicators
from tickframe.operators.positions import position_bars
from tickframe.operators.ranking import global_rank
from tickframe.plans.common import positioned_bars
from pyspark.sql import functions as F


def _indicators(spark, tables_dir, want, block_rows):
    pos = positioned_bars(spark, tables_dir)
    return compute_indicators(pos, want, block_rows=block_rows).toPandas()


def _close(a: pd.Series, b: pd.Series, tol: float = 1e-7) -> bool:
    a = a.astype(float).to_numpy()
    b = b.astype(float).to_numpy()
    same_null = np.array_equal(np.isnan(a), np.isnan(b))
    ok = np.isnan(a) | (np.abs(a - b) <= tol * np.maximum(1.0, np.abs(b)))
    return same_null and bool(ok.all())


def test_moving_average_and_ema_across_blocks(spark, odd_dir):
    got = _indicators(spark, odd_dir, {"ma", "ema"}, block_rows=250)
    got = got.sort_values(["series_id", "ts"])
    for _, g in got.groupby("series_id"):
        x = g["close"].astype(float)
        for n in (10, 30, 200):
            want_ma = x.rolling(n, min_periods=n).mean()
            assert _close(g[f"ma_{n}"], want_ma), f"ma_{n}"
            want_ema = x.ewm(span=n, adjust=True, ignore_na=False, min_periods=n).mean()
            assert _close(g[f"ema_{n}"], want_ema), f"ema_{n}"


def test_block_length_does_not_change_results(spark, tiny_dir):
    want = {"ema", "rsi", "stoch_d", "roc", "mom"}
    a = _indicators(spark, tiny_dir, want, block_rows=2048).sort_values(["series_id", "ts"])
    b = _indicators(spark, tiny_dir, want, block_rows=230).sort_values(["series_id", "ts"])
    for c in ["ema_10", "ema_200", "rsi_10", "rsi_200", "stoch_d_30", "roc_30", "mom_10"]:
        assert _close(a[c].reset_index(drop=True), b[c].reset_index(drop=True), 1e-9), c


def test_global_rank_equals_row_number(spark):
    # Small made-up groups, one of them much larger than the others.
    rows = [("hot", i, (i * 7919) % 1000) for i in range(600)]
    rows += [("cold", i, 1000 - i) for i in range(5)] + [("one", 0, 3)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    ranked = global_rank(df, ["g"], ["v", "id"], F.floor(F.col("v") / 100), "r").toPandas()
    ranked = ranked.sort_values(["g", "v", "id"])
    want = ranked.groupby("g").cumcount() + 1
    assert (ranked["r"].to_numpy() == want.to_numpy()).all()
    sizes = ranked.groupby("g")["group_size"].first().to_dict()
    assert sizes == {"hot": 600, "cold": 5, "one": 1}


def _made_up_bars(spark, closes: dict[str, list]):
    """Positioned bars of invented series that the feed's tables don't hold."""
    rows = [(s, t, None if c is None else float(c)) for s, own in closes.items() for t, c in enumerate(own, 1)]
    bars = spark.createDataFrame(rows, "series_id string, t long, close double")
    seconds = F.timestamp_seconds("t").cast("timestamp_ntz")
    price = [F.col("close").alias(c) for c in ("open", "high", "low")]
    return position_bars(bars.select("series_id", seconds.alias("ts"), *price, "close", F.lit(1.0).alias("volume_base")))


def _wilder_rsi(x: list[float], n: int) -> list[float]:
    gain = loss = 0.0
    out = [np.nan] * len(x)
    for k in range(1, len(x)):
        up, down = max(x[k] - x[k - 1], 0.0), max(x[k - 1] - x[k], 0.0)
        if k <= n:
            gain, loss = gain + up / n, loss + down / n
        else:
            gain, loss = ((n - 1) * gain + up) / n, ((n - 1) * loss + down) / n
        if k >= n and gain + loss > 0:
            out[k] = 100 * gain / (gain + loss)
    return out


def test_rsi_after_a_long_flat_stretch(spark):
    rng = np.random.default_rng(1)
    closes = [*(100 + rng.normal(size=400).cumsum()), *[77.0] * 6000]
    got = compute_indicators(_made_up_bars(spark, {"flat": closes}), {"rsi"}).toPandas().sort_values("t")
    for n in (10, 30):
        assert _close(got[f"rsi_{n}"], pd.Series(_wilder_rsi(closes, n)), 1e-6), n


def test_null_closes_and_extreme_prices(spark):
    rng = np.random.default_rng(2)
    moves = np.round(rng.normal(size=300).cumsum(), 3)
    closes = {
        "gap": [*(50 + moves), *[None] * 5000, 50.0],
        "large": list(1e12 + 64 * moves.round()),
        "small": [1e-12 * (50 + m.round()) for m in moves],
    }
    got = compute_indicators(_made_up_bars(spark, closes), {"ema", "label"}).toPandas().sort_values(["series_id", "t"])
    for name in ("large", "small"):
        own = got[got.series_id == name]
        x = pd.Series(closes[name])
        want = x.rolling(10, min_periods=1).mean() > x.rolling(60, min_periods=1).mean() * (1 + 1e-15)
        assert (own["signal"].to_numpy() == want.astype(float).to_numpy()).mean() > 0.99
        assert own["signal"].iloc[0] == 0.0
    assert len(got) == sum(map(len, closes.values()))


def test_label_tells_close_means_apart(spark):
    # Made-up prices a few ticks apart, whose means are equal or differ by less than doubles hold.
    rng = np.random.default_rng(2)
    series = {"flat": [0.1] * 90, "dear": list(50_000 + rng.integers(0, 2, 90) * 1e-8), "cheap": list(np.round(3e-8 + rng.integers(0, 3, 90) * 1e-8, 8))}
    rows = [(k, i, float(v)) for k, closes in series.items() for i, v in enumerate(closes)]
    bars = spark.createDataFrame(rows, "series_id string, i int, close double").selectExpr(
        "series_id", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, i) AS ts", "i", "close"
    )
    got = compute_indicators(position_bars(bars), {"label"}).select("series_id", "i", "signal").collect()
    exact = {k: [Fraction(Decimal(repr(float(v)))) for v in closes] for k, closes in series.items()}
    mean = lambda values: sum(values) / len(values)
    for k, i, signal in got:
        past = exact[k][: i + 1]
        assert signal == float(mean(past[-10:]) > mean(past[-60:])), (k, i)
    assert len(got) == len(rows)


def test_long_windows_are_worked_out_for_whole_blocks(spark, capsys):
    bars = _made_up_bars(spark, {"one": [float(i % 7) for i in range(250)]})
    compute_indicators(bars, {"ma", "ema", "rsi", "stoch_d"}).explain()
    frames = capsys.readouterr().out.split("FlatMapCoGroupsInArrow")[-1]
    assert "avg(" not in frames and "pow" not in frames.lower().split("flatmapgroupsinarrow")[-1]


def test_label_among_long_windows_tells_close_means_apart(spark):
    # Made-up prices a few ticks apart, with gaps: doubles alone can't tell their means apart.
    rng = np.random.default_rng(4)
    series = {"flat": [0.1] * 90, "dear": list(50_000 + rng.integers(0, 2, 300) * 1e-8), "gaps": [None] * 70 + [0.3, None] * 40}
    bars = _made_up_bars(spark, series)
    columns = ["series_id", "t", "mean_10", "mean_60", "signal"]
    alone, among = (compute_indicators(bars, want).select(columns).collect() for want in ({"label"}, {"label", "ma"}))
    assert sorted(map(str, alone)) == sorted(map(str, among)) and len(alone) == 540
