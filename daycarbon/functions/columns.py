"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from daycarbon import config


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def department(area: str | Column = "area_id") -> Column:
    """Department of a municipality code: its integer thousands."""
    return _div(area, 1000)


def _div(c: str | Column, n: int) -> Column:
    # Integer division truncating toward zero, as SQL `div` on integer codes.
    return (col_or(c) / F.lit(n)).cast("bigint")


def in_departments(area: str | Column = "area_id",
                   departments: Sequence[int] = config.REGION_DEPARTMENTS) -> Column:
    """True for areas whose department (a positive number) is listed.

    Written as ranges of area codes, one for each run of neighbouring departments, which Parquet scans
    check against their statistics.
    """
    listed = sorted(set(departments))
    firsts = [d for d in listed if d - 1 not in listed]
    lasts = [d for d in listed if d + 1 not in listed]
    ranges = [col_or(area).between(a * 1000, b * 1000 + 999) for a, b in zip(firsts, lasts)]
    return reduce(or_, ranges, F.lit(False))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is NULL or zero (instead of an error)."""
    return F.try_divide(col_or(num), col_or(den))


def positive_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den when den is above zero, else NULL."""
    d = col_or(den)
    return F.when(d > 0, col_or(num) / d)


def heating_degree_days(t: str | Column, threshold: float = config.HEATING_THRESHOLD) -> Column:
    """threshold - t when t is below the threshold, else 0; 0 for a NULL temperature."""
    t = col_or(t)
    return F.when(t < threshold, F.lit(threshold) - t).otherwise(F.lit(0.0))


def cooling_degree_days(t: str | Column, threshold: float = config.COOLING_THRESHOLD) -> Column:
    """t - threshold when t is above the threshold, else 0; 0 for a NULL temperature."""
    t = col_or(t)
    return F.when(t > threshold, t - F.lit(threshold)).otherwise(F.lit(0.0))


def weekday_name(d: str | Column, names: Sequence[str] = config.WEEKDAY_NAMES_FR) -> Column:
    """Day name of a date, Sunday first."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(col_or(d)))


def weekday_number(d: str | Column) -> Column:
    """Day number of a date with 0 for Sunday."""
    return (F.dayofweek(col_or(d)) - 1).cast("int")


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def year_start(year: int) -> Column:
    return ntz(f"{int(year):04d}-01-01 00:00:00")


def hour_of(ts: str | Column) -> Column:
    """A local timestamp truncated to its hour, as TIMESTAMP_NTZ (no time-zone round trip)."""
    ts = col_or(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def polynomial(coefficients: str | Column, x: str | Column) -> Column:
    """sum(c[i] * x^i) over an array of coefficients, constant term first."""
    x = col_or(x)
    return F.aggregate(
        F.transform(col_or(coefficients), lambda c, i: c * F.pow(x, i)),
        F.lit(0.0),
        lambda acc, term: acc + term,
    )


def piecewise_curve(t: str | Column, lo: str | Column = "lo", hi: str | Column = "hi",
                    cold: str | Column = "cold", middle: str | Column = "middle",
                    hot: str | Column = "hot") -> Column:
    """Regional demand curve f(t): linear below lo, polynomial on [lo, hi], linear above hi.

    NULL temperature gives NULL.
    """
    t, lo, hi = col_or(t), col_or(lo), col_or(hi)
    cold, hot = col_or(cold), col_or(hot)
    return (F.when(t < lo, cold.getItem(0) + cold.getItem(1) * t)
            .when(t <= hi, polynomial(middle, t))
            .when(t > hi, hot.getItem(0) + hot.getItem(1) * t))


def literal_polynomial(coefficients: Sequence[float], x: str | Column) -> Column:
    """sum(c[i] * x^i) with literal coefficients, constant term first, summed left to right."""
    x = col_or(x)
    expr = F.lit(0.0)
    for i, c in enumerate(coefficients):
        expr = expr + F.lit(float(c)) * F.pow(x, F.lit(float(i)))
    return expr


def literal_piecewise_curve(t: str | Column, lo: float, hi: float, cold: Sequence[float],
                            middle: Sequence[float], hot: Sequence[float]) -> Column:
    """piecewise_curve with the coefficients of one curve given as parameters."""
    t = col_or(t)
    return (F.when(t < lo, F.lit(float(cold[0])) + F.lit(float(cold[1])) * t)
            .when(t <= hi, literal_polynomial(middle, t))
            .when(t > hi, F.lit(float(hot[0])) + F.lit(float(hot[1])) * t))


def zone_from_label(label: str | Column,
                    patterns: Iterable[tuple[str, int]] = config.ZONE_LABEL_PATTERNS) -> Column:
    """Zone id of the first pattern contained in the label (case-sensitive), else NULL."""
    label = col_or(label)
    expr = None
    for text, zone in patterns:
        cond = label.contains(text)
        expr = F.when(cond, F.lit(zone).cast("bigint")) if expr is None else \
            expr.when(cond, F.lit(zone).cast("bigint"))
    return expr.otherwise(F.lit(None).cast("bigint"))


def matches_any_zone(label: str | Column,
                     patterns: Iterable[tuple[str, int]] = config.ZONE_LABEL_PATTERNS) -> Column:
    label = col_or(label)
    cond = None
    for text, _ in patterns:
        c = label.contains(text)
        cond = c if cond is None else (cond | c)
    return cond


def round_half_away(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (SQL ROUND)."""
    return F.round(col_or(c), scale)


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Round half to even (NumPy round)."""
    return F.bround(col_or(c), scale)
