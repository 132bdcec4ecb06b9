"""Column expressions shared by the feed parser, the scorers and the reports.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and never calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as the feeds write it: optional sign, digits,
# optional point with fraction digits, optional exponent ("5.000000e+00").
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# The token the feeds use for a missing number.
MISSING_MARKER = "?"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(text: str | Column) -> Column:
    """The text as a finite double, or NULL when it is not a decimal number.

    ``NULL``, ``n/a``, empty text, padded text, ``NaN`` and overflowing
    exponents all give NULL; no other spelling is forgiven.
    """
    t = col_(text)
    v = t.try_cast("double")
    return F.when(
        t.rlike(DECIMAL_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v
    )


def marker_value(text: str | Column, fill: float = 0.0,
                 marker: str = MISSING_MARKER) -> Column:
    """A feature field as the model sees it: the marker reads as ``fill``,
    decimal numbers as themselves, anything else as NULL (a bad field)."""
    t = col_(text)
    return F.when(t == F.lit(marker), F.lit(float(fill))).otherwise(decimal_value(t))


def is_binary_label(value: str | Column) -> Column:
    v = col_(value)
    return v.isNotNull() & v.isin(0.0, 1.0)


def unit_hash(*cols: str | Column, seed: int = 0) -> Column:
    """A uniform draw in [0, 1) that depends only on the given values and
    the seed, never on partitioning or row order."""
    h = F.xxhash64(F.lit(int(seed)), *[col_(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sigmoid(margin: str | Column) -> Column:
    """Logistic function as ``(1 + tanh(m / 2)) / 2``: it cannot overflow and
    names the margin once, so a large margin expression is not repeated in
    the generated code."""
    m = col_(margin)
    return F.lit(0.5) + F.lit(0.5) * F.tanh(m * F.lit(0.5))


def log1p_exp(margin: str | Column) -> Column:
    """``log(1 + exp(m))`` without overflow for large margins."""
    m = col_(margin)
    return F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    n, d = col_(num), col_(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def round_half_up(value: str | Column, digits: int = 3) -> Column:
    """Decimal rounding with ties away from zero (``F.round`` is HALF_UP)."""
    return F.round(col_(value), digits)


def dot(weights: list[float], values: list[Column]) -> Column:
    """``w . x`` for literal weights over a list of double columns."""
    terms = [F.lit(float(w)) * v for w, v in zip(weights, values)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out
