"""CSV exports are read by header name, whatever else the files hold."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from tickframe.sources.exports import read_exports

NAMES = ["series_id", "date", "open", "high", "low", "close", "Volume BTC", "Volume USD"]


def _write(path, names, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.DictWriter(f, names, lineterminator="\n")
        out.writeheader()
        out.writerows({n: r.get(n, "kept, \"quoted\"\nand broken") for n in names} for r in rows)


def _rows(keys, start):
    # Made-up bars; some numbers are missing.
    made = []
    for i, key in enumerate(keys):
        made.append(dict(zip(NAMES, [key, f"2024-03-31 02:30:00.{start + i:06d}", 1.5, "", 1e-9, 7, "NaN", "1e300"], strict=True)))
    return made


def test_layouts_quotes_and_time_zones(spark, tmp_path):
    keys = ["A", "a", " blank ", 'q"u,o"te', "line\nbreak\r\nend", "", "ü"]
    _write(tmp_path / "one.csv", NAMES + ["note"], _rows(keys, 0))
    _write(tmp_path / "two.csv", ["note, free", *reversed(NAMES)], _rows(keys, 100))
    _write(tmp_path / "none.csv", NAMES, [])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # where 02:30 did not exist that night
    try:
        got = read_exports(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.series_id, r.ts.microsecond) for r in got) == sorted((k, s + i) for s in (0, 100) for i, k in enumerate(keys))
    assert {r.ts.replace(microsecond=0) for r in got} == {dt.datetime(2024, 3, 31, 2, 30)}
    assert {tuple(r)[2:] for r in got} == {(1.5, None, 1e-9, 7.0, None, 1e300)}


def test_one_instrument_and_missing_columns(spark, tmp_path):
    _write(tmp_path / "one.csv", NAMES[1:], _rows(["x"], 0))
    assert [r.series_id for r in read_exports(spark, str(tmp_path), series_id="BTC").collect()] == ["BTC"]
    with pytest.raises(ValueError, match="series_id"):
        read_exports(spark, str(tmp_path))
