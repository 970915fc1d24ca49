"""Long windows and exponential means over row blocks.

Spark deals the rows of all series into blocks (see ``tickframe.operators.blocks``).
Each block is an Arrow table here, and its columns are worked out as whole arrays:
a window of 200 rows costs a few passes over the block instead of one frame a row.

Exponential means carry across blocks. A first pass leaves one row for each block
that another one follows: what its own rows add up to. The carries come from that
small table, and a second pass over the same shuffled rows adds them. Blocks are long,
so most series have only one.
"""

from __future__ import annotations

import sys
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.blocks import Scan, block_carries

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

BLOCK = ["series_id", "_block"]
#: Rows of a block whose columns are all worked out here.
LONG_BLOCK_ROWS = 65_536
#: Rows that an exponential sum takes at once, and the largest power that it may meet.
SCAN_ROWS, MAX_LOG_RANGE = 2048, 650.0


def ema_decay(n: int) -> float:
    return 1.0 - 2.0 / (n + 1.0)


def wilder_decay(n: int) -> float:
    return 1.0 - 1.0 / n


def _powers(decay: float, size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(size, dtype=float)
    return np.power(decay, steps), np.power(decay, -steps)


def _values(block: pa.Table, name: str) -> np.ndarray:
    """A column of doubles with NaN for null."""
    return block[name].to_numpy().astype(float, copy=False)


def _padded(x: np.ndarray, n: int) -> np.ndarray:
    return np.concatenate([np.full(n - 1, np.nan), x])


def _mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean of the last n rows, added up from the oldest; NaN unless all hold a value."""
    padded, total = _padded(x, n), np.zeros(len(x))
    for i in range(n):
        total += padded[i : i + len(x)]
    return total / n


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """100 part / whole; NaN where the whole is 0."""
    return 100.0 * (part / np.where(whole == 0, np.nan, whole))


def _extreme(f: np.ufunc, x: np.ndarray, spans: tuple[int, ...]) -> dict[int, np.ndarray]:
    """``f`` (minimum or maximum) of the last n rows, for each span n; NaN unless all hold a
    value. Each window is put together from two that overlap, half as long at least."""
    back = lambda v, n: np.concatenate([np.full(min(n, len(v)), np.nan), v[: max(len(v) - n, 0)]])
    found, size = {}, 1
    for n in sorted(spans):
        while 2 * size <= n:
            x, size = f(x, back(x, size)), 2 * size
        found[n] = f(x, back(x, n - size))
    return found


def _scan(decay: float, before: int, step: np.ndarray, value: np.ndarray, total: float) -> np.ndarray:
    """Exponential sum of ``value``, which starts from ``total`` at the step ``before`` and
    fades by ``decay`` with each step. A row is one step at most."""
    size = min(SCAN_ROWS, max(1, int(MAX_LOG_RANGE / -np.log(decay))), len(value))
    rest = -len(value) % size
    starts = np.append(before, step[:-1])[::size]
    away = np.append(step, np.full(rest, step[-1])).reshape(-1, size) - starts[:, None]
    down, up = (p[away] for p in _powers(decay, size + 1))
    sums = down * np.cumsum(np.append(value, np.zeros(rest)).reshape(-1, size) * up, axis=1)
    for own, weight in zip(sums, down, strict=True):
        own += weight * total
        total = own[-1]
    return sums.ravel()[: len(value)]


def _scans(block: pa.Table, means: list[int], averages: list[int], carried: dict[str, float]) -> dict[str, np.ndarray]:
    """Each exponential sum for the rows after the halo, from what earlier blocks carry."""
    own = ~block["_halo"].to_numpy()
    close = _values(block, "close")
    found = {}

    def scan(name: str, decay: float, before: int, step: np.ndarray, value: np.ndarray) -> None:
        found[name] = _scan(decay, before, step, value, carried.get(name, 0.0))

    if means:
        x = close[own]
        step = np.arange(1, len(x) + 1)
        for n in means:
            scan(f"_ema_num_{n}", ema_decay(n), 0, step, np.nan_to_num(x, nan=0.0, posinf=np.inf, neginf=-np.inf))
            scan(f"_ema_den_{n}", ema_decay(n), 0, step, (~np.isnan(x)).astype(float))
    if averages:
        change = np.diff(close, prepend=np.nan)[own]
        changed, k = block["dv"].to_numpy()[own], block["k"].to_numpy()[own]
        for n in averages:
            # Scaling the first n changes by b^(k-n) seeds the average with
            # their plain mean; later changes enter with weight 1/n.
            boost = np.power(wilder_decay(n), np.minimum(k, n) - float(n)) if k[0] < n else 1.0
            for part, sign in (("gain", 1.0), ("loss", -1.0)):
                value = np.where(changed, np.maximum(sign * change, 0.0) / n * boost, 0.0)
                scan(f"_w_{part}_{n}", wilder_decay(n), k[0] - changed[0], k, value)
    return found


def _exact_sums(x: np.ndarray, ends: np.ndarray, rows: int) -> np.ndarray:
    """Whole-number sums of the prices before each row and at the end, in units of the
    16th decimal place. NaN counts as 0, and so do rows that are in none of the windows
    of ``rows`` rows up to each of ``ends``."""
    change = np.zeros(len(x) + 1, int)
    np.add.at(change, np.maximum(ends + 1 - rows, 0), 1)
    np.add.at(change, ends + 1, -1)
    here = np.flatnonzero((np.cumsum(change)[:-1] > 0) & ~np.isnan(x))
    units = np.zeros(len(x) + 1, object)
    units[here + 1] = [int(Decimal(repr(v)).scaleb(16).to_integral_value(ROUND_HALF_UP)) for v in x[here].tolist()]
    return np.cumsum(units)


def _label(close: np.ndarray, windows: tuple[int, int]) -> dict[str, np.ndarray]:
    """Short and long mean of the closes at hand, and whether the short one is
    greater. As in ``exact_mean_greater``, doubles decide where their rounding
    cannot matter, and whole numbers elsewhere."""
    here, x = ~np.isnan(close), np.nan_to_num(close, nan=0.0, posinf=np.inf, neginf=-np.inf)

    def total(values: np.ndarray, n: int) -> np.ndarray:
        padded, out = np.concatenate([np.zeros(n - 1), values]), np.zeros(len(values))
        for i in range(n):
            out += padded[i : i + len(values)]
        return out

    (short, long), (n_short, n_long), (size_short, size_long) = ([total(v, n) for n in windows] for v in (x, here.astype(float), np.abs(x)))
    apart = short * n_long - long * n_short
    greater = apart > 0
    doubt = 1e-13 * (size_short * n_long + size_long * n_short) + 1e-15 * n_short * n_long
    unclear = np.flatnonzero(~(np.abs(apart) > doubt) & (n_short > 0))
    if len(unclear):
        until = _exact_sums(close, unclear, max(windows))
        a, b = (until[unclear + 1] - until[np.maximum(unclear + 1 - n, 0)] for n in windows)
        greater[unclear] = a * n_long[unclear].astype(int).astype(object) > b * n_short[unclear].astype(int).astype(object)
    means = [s / np.where(n > 0, n, np.nan) for s, n in ((short, n_short), (long, n_long))]
    return {"mean_10": means[0], "mean_60": means[1], "signal": (greater & (n_short > 0) & (n_long > 0)).astype(float)}


def _windows(block: pa.Table, groups: set[str], spans: tuple[int, ...], label_windows: tuple[int, int]) -> dict[str, np.ndarray]:
    close = _values(block, "close")
    found = _label(close, label_windows) if "label" in groups else {}
    if "ma" in groups:
        found |= {f"ma_{n}": _mean(close, n) for n in spans}
    earlier = lambda n: _padded(close, n + 1)[: len(close)]
    if "roc" in groups:
        found |= {f"roc_{n}": _share(close - earlier(n - 1), earlier(n - 1)) for n in spans[:2]}
    if "mom" in groups:
        found |= {f"mom_{n}": close - earlier(n) for n in spans[:2]}
    if groups & {"extremes", "stoch_k", "stoch_d"}:
        low, high = _values(block, "low"), _values(block, "high")
        lows, highs = _extreme(np.minimum, low, spans), _extreme(np.maximum, high, spans)
        for n in spans:
            lowest, highest = lows[n], highs[n]
            found |= {f"lowest_low_{n}": lowest, f"highest_high_{n}": highest} if "extremes" in groups else {}
            if groups & {"stoch_k", "stoch_d"}:
                found[f"stoch_k_{n}"] = _share(close - lowest, highest - lowest)
            if "stoch_d" in groups:
                found[f"stoch_d_{n}"] = _mean(found[f"stoch_k_{n}"], 3)
    return found


def add_long_windows(
    blocked: DataFrame,
    rows: DataFrame,
    groups: set[str],
    spans: tuple[int, ...],
    label_windows: tuple[int, int],
    last_block: Column | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """``rows`` after their halo, with the columns of ``groups``: ``label``, ``ma``,
    ``ema``, ``roc``, ``mom``, ``wilder``, ``rsi``, ``extremes``, ``stoch_k`` and ``stoch_d``.

    ``blocked`` comes from ``with_halo_blocks``; ``rows`` are the same rows, maybe
    with more columns. ``last_block`` is the number of a series' last block, if known.
    ``keep`` names the columns to return (default: all).
    """
    means = list(spans) if "ema" in groups else []
    averages = list(spans) if groups & {"wilder", "rsi"} else []
    scans = [Scan(f"_ema_{p}_{n}", "t", ema_decay(n)) for n in means for p in ("num", "den")]
    scans += [Scan(f"_w_{p}_{n}", "k", wilder_decay(n)) for n in averages for p in ("gain", "loss")]
    outs = [s.out for s in scans]
    names = ["mean_10", "mean_60", "signal"] if "label" in groups else []
    names += [f"ma_{n}" for n in spans if "ma" in groups] + [f"ema_{n}" for n in means]
    names += [f"{c}_{n}" for c in ("roc", "mom") for n in spans[:2] if c in groups]
    names += [f"avg_{p}_{n}" for n in spans for p in ("gain", "loss") if "wilder" in groups]
    names += [f"rsi_{n}" for n in spans if "rsi" in groups]
    names += [f"{c}_{n}" for n in spans for c in ("lowest_low", "highest_high") if "extremes" in groups]
    names += [f"stoch_k_{n}" for n in spans if groups & {"stoch_k", "stoch_d"}]
    names += [f"stoch_d_{n}" for n in spans if "stoch_d" in groups]
    names = [c for c in names if keep is None or c in keep]
    kept = [f for f in rows.schema if keep is None or f.name in keep]
    own_names = [f.name for f in kept]

    def ends(block: pa.Table) -> pa.Table:
        block = block.sort_by("t")
        last = {c: block[c].slice(len(block) - 1) for c in [*BLOCK, "t", "k"]}
        if block["_halo"][-1].as_py():  # the series ends with the block before
            return pa.table(last | {name: pa.array([0.0]) for name in outs}).slice(0, 0)
        sums = _scans(block, means, averages, {})
        return pa.table(last | {name: pa.array(sums[name][-1:]) for name in outs})

    def add(block: pa.Table, carries: pa.Table | None) -> pa.Table:
        block = block.sort_by("t")
        own = ~block["_halo"].to_numpy()
        if not own.any():
            block = block.select(own_names).slice(0, 0)
            for name in names:
                block = block.append_column(name, pa.array([], pa.float64()))
            return block
        found = {name: x[own] for name, x in _windows(block, groups, spans, label_windows).items()}
        if outs:
            carried = {name: carries[name][0].as_py() for name in outs} if len(carries) else {}
            sums = _scans(block, means, averages, carried)
            seen, changed, k = (block[c].to_numpy()[own] for c in ("nn", "dv", "k"))
            for n in means:
                total = sums[f"_ema_den_{n}"]
                found[f"ema_{n}"] = np.where(seen >= n, sums[f"_ema_num_{n}"] / np.where(total == 0, np.nan, total), np.nan)
            for n in averages:
                gain, loss = (np.where(changed & (k >= n), sums[f"_w_{p}_{n}"], np.nan) for p in ("gain", "loss"))
                found |= {f"avg_gain_{n}": gain, f"avg_loss_{n}": loss, f"rsi_{n}": _share(gain, gain + loss)}
        block = block.select(own_names).filter(pa.array(own))
        for name in names:
            block = block.append_column(name, pa.array(found[name], pa.float64(), from_pandas=True))
        return block

    schema = T.StructType([*kept, *[T.StructField(name, T.DoubleType()) for name in names]])
    if not scans:
        return rows.groupBy(*BLOCK).applyInArrow(lambda block: add(block, None), schema)
    fields = [f for f in blocked.schema if f.name in (*BLOCK, "t", "k")]
    fields = sorted(fields, key=lambda f: [*BLOCK, "t", "k"].index(f.name))
    if last_block is not None:
        # The partition's number is known only after the shuffle: so both passes read the same one.
        blocked = blocked.where(F.when(F.spark_partition_id() >= 0, F.col("_block") < last_block))
    sums = blocked.groupBy(*BLOCK).applyInArrow(ends, T.StructType([*fields, *[T.StructField(name, T.DoubleType()) for name in outs]]))
    return rows.groupBy(*BLOCK).cogroup(block_carries(sums, scans).groupBy(*BLOCK)).applyInArrow(add, schema)
