"""Checks and arithmetic on factor vectors held as ``array<double>``.

A factor vector can be scored only when it is non-null, has exactly the
model's rank, and every element is a finite number.  Invalid vectors must be
removed before scoring: ``zip_with`` pads unequal arrays with nulls and NaN
sorts above every number, so one bad vector would otherwise win every top-k.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def vector_problem(features: Column | str, rank: int | Column) -> Column:
    """The first problem that makes a vector unscorable, or null.

    Problems, in the order they are tested: ``null_vector``,
    ``wrong_length``, ``null_element``, ``not_finite`` (NaN or infinite).
    """
    v = _col(features)
    r = rank if isinstance(rank, Column) else F.lit(int(rank))
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != r, F.lit("wrong_length"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
        .when(~F.forall(v, _is_finite), F.lit("not_finite"))
    )


def is_valid_vector(features: Column | str, rank: int | Column) -> Column:
    """True when the vector has the model's rank and only finite elements."""
    v = _col(features)
    r = rank if isinstance(rank, Column) else F.lit(int(rank))
    return F.coalesce(
        v.isNotNull()
        & (F.size(v) == r)
        & F.forall(v, lambda x: x.isNotNull() & _is_finite(x)),
        F.lit(False),
    )


def dot(a: Column | str, b: Column | str, rank: int | None = None) -> Column:
    """Dot product of two equal-length double arrays, summed left to right.

    With ``rank`` given (vectors already checked to have that length) the
    sum is unrolled into ``a[0]*b[0] + a[1]*b[1] + ...``, evaluated in the
    same left-to-right order, so both forms give identical bits.
    """
    if rank is not None:
        x, y = _col(a), _col(b)
        total = None
        for i in range(int(rank)):
            term = x.getItem(i) * y.getItem(i)
            total = term if total is None else total + term
        return total if total is not None else F.lit(0.0)
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x * y),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )
