"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "price_bars",
    "instruments",
    "venues",
    "model_runs",
    "fold_scores",
    "feature_importances",
    "model_predictions",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if type(v) is datetime.date:
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel=1e-9, abs_=1e-9, limit=5) -> list[str]:
    """Differences between two results as messages (empty when they agree).

    Rows are matched after sorting on all columns in the Spark column order;
    numbers compare with a relative and absolute tolerance.
    """
    problems = []
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing or len(cols) != len(duck_pdf.columns):
        return [f"columns differ: spark {cols} duckdb {list(duck_pdf.columns)}"]
    a = sorted(rows_of(spark_pdf, cols), key=_sort_key)
    b = sorted(rows_of(duck_pdf, cols), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row count spark {len(a)} duckdb {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n   duckdb {rb}")
            if len(problems) >= limit:
                break
    return problems
