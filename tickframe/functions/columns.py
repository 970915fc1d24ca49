"""Column expressions shared by the operators.

Everything here builds JVM-side expressions only, so callers stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# A price is compared as a decimal with 16 fractional digits, enough for ticks of
# 1e-8 and below, and added up in four parts that fit long integers: prices up to
# 1e22 and windows of up to 99,999 rows stay exact.
PRICE_DECIMAL = "decimal(38,16)"
SUM_DECIMAL = "decimal(19,0)"
COUNT_DECIMAL = "decimal(5,0)"
_BILLION, _HUNDRED_MILLION = 10**9, 10**8


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp.

    Works on ``timestamp_ntz`` without consulting the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c
    )


def from_epoch_micros(col: Column | str) -> Column:
    """Inverse of :func:`epoch_micros`, returning ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add(
        "MICROSECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def _div(value: Column, size: int) -> Column:
    return F.call_function("div", value, F.lit(size))


def exact_running_sums(price: Column, running: WindowSpec) -> dict[str, Column]:
    """Columns from which :func:`exact_mean_greater` takes the sums of any window:
    the count and the four parts of the prices so far."""
    exact = price.cast(PRICE_DECIMAL)
    whole = F.floor(exact).cast("decimal(22,0)")
    rest = ((exact - F.floor(exact)).cast("decimal(17,16)") * _HUNDRED_MILLION**2).cast("long")
    parts = [_div(whole, _BILLION), (whole % _BILLION).cast("long"), _div(rest, _HUNDRED_MILLION), rest % _HUNDRED_MILLION]
    sums = {f"_price_part_{i}": F.coalesce(F.sum(p).over(running), F.lit(0)) for i, p in enumerate(parts)}
    return {"_price_count": F.count(price).over(running), **sums}


def exact_window_sums(rows: int, order: WindowSpec) -> list[Column]:
    """Count and four price parts of the last ``rows`` rows: each the difference of
    two running sums, whatever the window's length."""
    names = ["_price_count", *[f"_price_part_{i}" for i in range(4)]]
    return [F.col(name) - F.lag(name, rows, 0).over(order) for name in names]


def exact_mean_greater(short: list[Column], long: list[Column]) -> Column:
    """True when the mean price of the first window exceeds that of the second,
    compared without rounding; both as from :func:`exact_window_sums`.

    Each sum is multiplied by the other window's count, so equal prices can never
    look different. Doubles decide wherever their rounding error cannot matter,
    whole numbers elsewhere. Null when either window has no price.
    """

    def total(sums: list[Column]) -> tuple[Column, Column]:
        """The sum of prices, and the size of the numbers that it was added from."""
        whole, rest = sums[1] * 1e9 + sums[2], sums[3] * 1e-8 + sums[4] * 1e-16
        return whole + rest, F.abs(sums[1]) * 1e9 + F.abs(sums[2]) + rest

    (a, size_a), (b, size_b) = total(short), total(long)
    apart = a * long[0] - b * short[0]
    clear = F.abs(apart) > (size_a * long[0] + size_b * short[0]) * 1e-14
    # A function over an array keeps the long exact expression out of generated code.
    windows = F.array(F.struct(F.array(*short).alias("a"), F.array(*long).alias("b")))
    exact = F.transform(windows, lambda w: _exactly_greater(w["a"], w["b"]))[0]
    return F.when((short[0] > 0) & (long[0] > 0), F.when(clear, apart > 0).otherwise(exact))


def _exactly_greater(short: Column, long: Column) -> Column:
    def difference(part: int) -> Column:
        a = short[part].cast(SUM_DECIMAL) * long[0].cast(COUNT_DECIMAL)
        return a - long[part].cast(SUM_DECIMAL) * short[0].cast(COUNT_DECIMAL)

    parts = difference(3) * _HUNDRED_MILLION + difference(4)
    carried = _div(parts, _HUNDRED_MILLION**2)
    units = difference(1) * _BILLION + difference(2) + carried
    left = parts - carried * _HUNDRED_MILLION**2
    return (units > 0) | ((units == 0) & (left > 0))


def significant(value: Column, digits: int) -> Column:
    """``value`` rounded to so many significant digits; what is too small for
    that in double precision becomes 0."""
    scale = F.pow(F.lit(10.0), digits - 1 - F.floor(F.log10(F.abs(value))))
    return F.when(F.abs(value) < 1e-290, F.lit(0.0)).otherwise(F.rint(value * scale) / scale)
