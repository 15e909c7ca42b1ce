"""Column-expression helpers shared by every operator.

All helpers return ``Column`` objects built from built-in Spark functions, so they
stay inside whole-stage code generation.  Ratios are computed on decimals where the
inputs are money or counts, which keeps half-away-from-zero rounding exact.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wide exact type for counts that take part in decimal division.
COUNT_DECIMAL = "decimal(20,0)"


def to_date(value: str | dt.date) -> dt.date:
    """Accept ISO strings or dates for period parameters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_month(d: dt.date) -> dt.date:
    """First day of the month after ``d``'s month."""
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def month_start(col: str | Column) -> Column:
    """Month-start date of a date column (year kept, unlike a bare month number)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def in_periods(col: str, periods: Iterable[str | dt.date] | None) -> Column:
    """Predicate selecting rows whose date falls in any of the given months.

    Written as half-open date ranges so that Parquet row-group and partition pruning
    apply; ``month(d) = m`` would not be pushed to the scan.
    """
    if periods is None:
        return F.lit(True)
    ranges = []
    for p in periods:
        start = to_date(p).replace(day=1)
        ranges.append((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(add_month(start))))
    if not ranges:
        return F.lit(False)
    return reduce(lambda a, b: a | b, ranges)


def in_range(col: str, start: str | dt.date, end_inclusive: str | dt.date) -> Column:
    """Inclusive date range predicate, pushed to the scan."""
    return (F.col(col) >= F.lit(to_date(start))) & (F.col(col) <= F.lit(to_date(end_inclusive)))


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_count_decimal(x: str | Column) -> Column:
    """Cast an integer count to a decimal so that division stays exact."""
    return _c(x).cast(COUNT_DECIMAL)


def dec_ratio(num: str | Column, den: str | Column, scale: int, times: int = 1) -> Column:
    """``round(times * num / den, scale)`` half away from zero; NULL for a 0 or NULL divisor.

    Both sides must be decimals or integers; integers are widened to decimals first.
    """
    n = _c(num)
    d = _c(den)
    if times != 1:
        n = n * F.lit(times).cast("decimal(10,0)")
    return F.round(F.try_divide(n, d), scale)


def dbl_ratio(num: str | Column, den: str | Column) -> Column:
    """Double ratio that is NULL (never an error or NaN) for a 0 or NULL divisor."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct_change(after: str | Column, before: str | Column) -> Column:
    """``100 * (after - before) / before`` as a double, NULL when before is 0 or NULL."""
    a = _c(after).cast("double")
    b = _c(before).cast("double")
    return F.try_divide(F.lit(100.0) * (a - b), b)


def norm(x: str | Column) -> Column:
    """Trim and lower-case a label such as a channel or status."""
    return F.lower(F.trim(_c(x)))


def erfc(x: str | Column, terms: int = 60) -> Column:
    """Complementary error function for ``x >= 0`` as a column expression.

    Spark has no built-in erf.  Below 2 the Maclaurin series of erf is folded in
    Horner form; from 2 up the Laplace continued fraction of erfc is folded from its
    tail (Abramowitz and Stegun 7.1.6 and 7.1.14).  Both agree with ``math.erfc``
    to about 1e-13 relative on [0, 10].  It runs once per result row, so the
    interpreted higher-order function costs nothing measurable.
    """
    x = _c(x).cast("double")
    ks = F.sequence(F.lit(terms), F.lit(1), F.lit(-1))
    series = F.aggregate(
        ks, F.lit(1.0), lambda s, k: F.lit(1.0) + s * F.lit(2.0) * x * x / (F.lit(2.0) * k + F.lit(1.0))
    )
    small = F.lit(1.0) - F.lit(2.0) * x * F.exp(-x * x) * series / F.lit(math.sqrt(math.pi))
    frac = F.aggregate(ks, x, lambda f, k: x + (k.cast("double") / F.lit(2.0)) / f)
    large = F.exp(-x * x) / (F.lit(math.sqrt(math.pi)) * frac)
    return F.when(x.isNull(), None).when(x < 2.0, small).otherwise(large)


def normal_quantile(q: float) -> float:
    """Exact standard-normal quantile, folded into the plan as a literal."""
    return NormalDist().inv_cdf(q)


_FIELD = re.compile(r"\s*(\w+)\s+([a-z_]+(?:\(\d+\s*,\s*\d+\))?)\s*(?:,|$)")


def parse_columns(ddl: str) -> list[tuple[str, str]]:
    """Split a ``name type, name type`` list; decimal types keep their precision."""
    fields = _FIELD.findall(ddl)
    if not fields:
        raise ValueError(f"no columns in {ddl!r}")
    return fields


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project ``df`` onto a ``name type, ...`` column list, casting each column."""
    return df.select([F.col(name).cast(kind).alias(name) for name, kind in parse_columns(ddl)])


def column_names(ddl: str) -> Sequence[str]:
    return [name for name, _ in parse_columns(ddl)]
