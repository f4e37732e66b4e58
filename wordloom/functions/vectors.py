"""Column-level vector arithmetic on ``array<double>`` columns.

All functions are built-in higher-order expressions (``zip_with``,
``aggregate``, ``transform``), so they run in the JVM without Python.

A per-row number used inside a lambda (a norm, a weight) is first repeated
into an array and zipped in, never referenced from the lambda: Spark inlines
column expressions into lambdas, so a norm referenced there would be
recomputed for every element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(v: Column | str) -> Column:
    return _col(v).cast("array<double>")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(v: Column | str) -> Column:
    """Euclidean length."""
    return F.sqrt(F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x * x))


def _repeated(s: Column, like: Column) -> Column:
    """``s`` evaluated once per row, repeated to the length of ``like``."""
    return F.array_repeat(s, F.size(like))


def scale(v: Column | str, s: Column | float) -> Column:
    """``v * s`` element-wise."""
    arr = _col(v)
    if not isinstance(s, Column):
        return F.transform(arr, lambda x: x * F.lit(float(s)))
    return F.zip_with(arr, _repeated(s, arr), lambda x, f: x * f)


def divide(v: Column | str, s: Column) -> Column:
    """``v / s`` element-wise, with ``s`` evaluated once per row."""
    arr = _col(v)
    return F.zip_with(arr, _repeated(s, arr), lambda x, d: x / d)


def add(a: Column | str, b: Column | str, weight_b: Column | float = 1.0) -> Column:
    """``a + weight_b * b`` element-wise."""
    if not isinstance(weight_b, Column):
        w = F.lit(float(weight_b))
        return F.zip_with(_col(a), _col(b), lambda x, y: x + w * y)
    return F.zip_with(_col(a), scale(b, weight_b), lambda x, y: x + y)


def subtract(a: Column | str, b: Column | str) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def unit(v: Column | str) -> Column:
    """``v / |v|``; null when the length is zero."""
    n = norm(v)
    return F.when(n > 0, divide(v, n))
