"""Technical indicators over positioned bars, in one blocked window plan.

Row t is the t-th clean bar of a series by ts; every frame counts rows, never
time, and never crosses series. Finite frames run inside halo blocks (see
``tickframe.operators.blocks``). Long frames and exponential means are worked out
for whole blocks at a time (see ``tickframe.operators.smoothing``).

Definitions (x = close, n = window or span):

- ``mean_10``/``mean_60``: mean of the non-null closes of the last 10/60 rows,
  accepting partial windows; ``signal`` is 1.0 when the 10-row mean exceeds
  the 60-row mean, compared exactly on decimal sums, else 0.0.
- ``ma_n``: mean of the last n closes, null unless all n are present.
- ``ema_n``: sum of b^i x[t-i] over sum of b^i, b = 1 - 2/(n+1), over all
  non-null history; null rows add nothing but still age older weights;
  null until n closes have been seen.
- ``roc_n`` = 100 (x[t] - x[t-n+1]) / x[t-n+1]; ``mom_n`` = x[t] - x[t-n].
- ``delta``, ``gain``, ``loss``: one-row change and its positive parts.
- ``avg_gain_n``/``avg_loss_n``: Wilder averages over the defined changes
  only (seeded by the mean of the first n, then y = ((n-1) y + v) / n);
  ``rsi_n`` = 100 U / (U + D).
- ``lowest_low_n``/``highest_high_n``: full-window extremes;
  ``stoch_k_n`` = 100 (x - LL) / (HH - LL); ``stoch_d_n`` its 3-row mean.
- ``market_return``: c[t]/c[t-1] - 1 on forward-filled closes;
  ``actual_return`` = market_return x previous row's signal;
  ``cum_market``/``cum_actual``: running sums, null where the return is null.
- ``trade``: number of the latest trade, counted where the label turns to 1.0.

Zero divisors give null throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import exact_mean_greater, exact_running_sums, exact_window_sums
from tickframe.operators.blocks import (
    DEFAULT_BLOCK_ROWS,
    add_running_sums,
    block_window,
    frame,
    running,
    with_halo_blocks,
)
from tickframe.operators.smoothing import LONG_BLOCK_ROWS, add_long_windows

SPANS = (10, 30, 200)
LABEL_SHORT, LABEL_LONG = 10, 60
FEATURE_COLUMNS = [
    "close",
    "volume_base",
    "ema_10",
    "ema_30",
    "ema_200",
    "roc_10",
    "roc_30",
    "mom_10",
    "mom_30",
    "rsi_10",
    "rsi_30",
    "rsi_200",
    "stoch_k_10",
    "stoch_d_10",
    "stoch_k_30",
    "stoch_d_30",
    "stoch_k_200",
    "stoch_d_200",
    "ma_10",
    "ma_30",
    "ma_200",
]
VALUE_COLUMNS = ["signal", *FEATURE_COLUMNS]

GROUPS = {
    "label",
    "ma",
    "ema",
    "lag_diff",
    "roc",
    "mom",
    "gain_loss",
    "wilder",
    "rsi",
    "extremes",
    "stoch_k",
    "stoch_d",
    "returns",
    "position",
    "cum_market",
    "cum_actual",
    "signal_change",
    "previous_bar",
    "strategy",
    "cum_strategy",
    "trade",
}

#: Groups of long windows and exponential means.
LONG_GROUPS = {"ma", "ema", "wilder", "rsi", "extremes", "stoch_k", "stoch_d"}
#: Groups that join the work on whole blocks when no other column needs them.
SHORT_GROUPS = {"label", "roc", "mom"}


def _needed(want: set[str], has_signal: bool) -> set[str]:
    unknown = set(want) - GROUPS
    if unknown:
        raise ValueError(f"unknown indicator groups {sorted(unknown)}")
    need = set(want)
    if "trade" in need:
        need |= {"signal_change", "position"}
    if "signal_change" in need:
        need |= {"label"}
    if "cum_strategy" in need:
        need |= {"strategy"}
    if "strategy" in need:
        need |= {"returns"}
    if "cum_actual" in need:
        need |= {"position"}
    if "position" in need:
        need |= {"returns"} if has_signal else {"label", "returns"}
    if "cum_market" in need:
        need |= {"returns"}
    return need


def _halo(need: set[str], spans: tuple[int, ...], label_windows: tuple[int, int]) -> int:
    # Longest look-back of any finite frame, including frames over frames.
    h = 0
    if "label" in need:
        h = max(h, max(label_windows) - 1)
    if "position" in need or "signal_change" in need:
        h = max(h, max(label_windows))
    if {"ma", "extremes", "stoch_k"} & need:
        h = max(h, max(spans) - 1)
    if "stoch_d" in need:
        h = max(h, max(spans) + 1)
    if "roc" in need:
        h = max(h, max(spans[:2]) - 1)
    if "mom" in need:
        h = max(h, max(spans[:2]))
    if "lag_diff" in need:
        h = max(h, 10)
    return max(h, 1)


def compute_indicators(
    positioned: DataFrame,
    want: set[str],
    spans: tuple[int, ...] = SPANS,
    block_rows: int | None = None,
    label_windows: tuple[int, int] = (LABEL_SHORT, LABEL_LONG),
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the indicator groups in ``want`` to bars from ``position_bars``.

    ``spans`` are the windows of ma/ema/rsi/stochastics; rate of change and
    momentum use the first two. ``label_windows`` are the short and long
    means of the crossover label (whose columns keep the names ``mean_10``
    and ``mean_60``). Only the requested groups (and what they depend on)
    are planned. ``keep`` names the columns to return (default: all). Bars with
    ``group_size`` take less work where exponential means are wanted.
    """
    has_signal = "signal" in positioned.columns
    need = _needed(want, has_signal)
    halo = _halo(need, spans, label_windows)
    long = need & LONG_GROUPS
    if long and not has_signal and not need & {"position", "signal_change"}:
        long |= need & SHORT_GROUPS
    whole = long == need
    rows = block_rows or (LONG_BLOCK_ROWS if whole and long else DEFAULT_BLOCK_ROWS)
    df = blocked = with_halo_blocks(positioned, rows, halo)
    w = block_window()
    x = F.col("close")
    first: dict[str, Column] = {}
    if "label" in need - long:
        df = df.withColumns(exact_running_sums(x, running()))
        fs, fl = frame(label_windows[0]), frame(label_windows[1])
        first["mean_10"] = F.avg(x).over(fs)
        first["mean_60"] = F.avg(x).over(fl)
        first["signal"] = F.when(exact_mean_greater(*[exact_window_sums(n, w) for n in label_windows]), F.lit(1.0)).otherwise(F.lit(0.0))
    if "lag_diff" in need:
        for k in (1, 10):
            first[f"lag_{k}"] = F.lag(x, k).over(w)
    if "roc" in need - long:
        for n in spans[:2]:
            p = F.lag(x, n - 1).over(w)
            first[f"roc_{n}"] = F.lit(100.0) * F.try_divide(x - p, p)
    if "mom" in need - long:
        for n in spans[:2]:
            first[f"mom_{n}"] = x - F.lag(x, n).over(w)
    if "gain_loss" in need:
        first["delta"] = x - F.lag(x, 1).over(w)
    if "returns" in need:
        prev = F.lag("ffill_close", 1).over(w)
        first["market_return"] = F.try_divide(F.col("ffill_close"), prev) - F.lit(1.0)
    df = df.withColumns(first) if first else df

    second: dict[str, Column] = {}
    if "lag_diff" in need:
        for k in (1, 10):
            second[f"diff_{k}"] = x - F.col(f"lag_{k}")
    if "gain_loss" in need:
        d = F.col("delta")
        second["gain"] = F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))
        second["loss"] = F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))
    if "position" in need:
        second["actual_return"] = F.col("market_return") * F.lag("signal", 1).over(w) + F.lit(0.0)
    if "signal_change" in need:
        second["previous_signal"] = F.lag("signal", 1).over(w)
        second["previous_ts"] = F.lag("ts", 1).over(w)
    if "previous_bar" in need:
        second["previous_bar_ts"] = F.lag("ts", 1).over(w)
    if "strategy" in need:
        second["prev_signal_pred"] = F.lag("signal_pred", 1).over(w)
        second["strategy_return"] = (
            F.col("market_return") * F.lag("signal_pred", 1).over(w) + F.lit(0.0)
        )
    if second:
        df = df.withColumns(second)
    if long:
        own = [c for c in df.columns if not c.startswith("_") or c in ("_block", "_halo")]
        last = F.floor((F.col("group_size") - 1) / rows) if "group_size" in blocked.columns else None
        df = add_long_windows(blocked, df.select(*own), long, spans, label_windows, last, keep if whole else None)
        if whole and keep:
            return df.select(*keep)

    sums: dict[str, Column] = {}
    if "cum_market" in need:
        sums["cum_market"] = F.col("market_return")
    if "cum_actual" in need:
        sums["cum_actual"] = F.col("actual_return")
    if "cum_strategy" in need:
        sums["cum_strategy"] = F.col("strategy_return")
    if "trade" in need:
        entry = (F.col("signal") == 1.0) & (F.col("previous_signal") == 0.0)
        sums["trade"] = entry.cast("double")
    if sums:
        df = add_running_sums(df, {f"_{name}": value for name, value in sums.items()})
        final = {name: F.when(value.isNotNull(), F.col(f"_{name}")) for name, value in sums.items() if name != "trade"}
        df = df.withColumns(final | ({"trade": F.col("_trade").cast("long")} if "trade" in sums else {}))
    else:
        df = df.where(~F.col("_halo"))
    return df.select(*(keep or [c for c in df.columns if not c.startswith("_")]))


def crossover_returns(positioned: DataFrame, pairs: list[tuple[int, int]], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``market_return`` and, for each (short, long) pair of label windows,
    ``return_<short>_<long>``: what the label of the previous row earns.

    All pairs share one pass over the blocks, and each window's sums are taken once.
    """
    windows = sorted({n for pair in pairs for n in pair})
    df = with_halo_blocks(positioned, block_rows, windows[-1])
    w = block_window()
    sums = {n: [f"_sum_{n}_{i}" for i in range(5)] for n in windows}
    own = {name: s for n in windows for name, s in zip(sums[n], exact_window_sums(n, w), strict=True)}
    previous = F.lag("ffill_close", 1).over(w)
    own["market_return"] = F.try_divide(F.col("ffill_close"), previous) - F.lit(1.0)
    df = df.withColumns(exact_running_sums(F.col("close"), running())).withColumns(own)
    held = {f"_held_{a}_{b}": exact_mean_greater([F.col(c) for c in sums[a]], [F.col(c) for c in sums[b]]) for a, b in pairs}
    df = df.withColumns({name: F.when(above, F.lit(1.0)).otherwise(F.lit(0.0)) for name, above in held.items()})
    earned = {f"return_{a}_{b}": F.col("market_return") * F.lag(f"_held_{a}_{b}", 1).over(w) + F.lit(0.0) for a, b in pairs}
    return df.withColumns(earned).where(~F.col("_halo")).select(*positioned.columns, "market_return", *earned)
