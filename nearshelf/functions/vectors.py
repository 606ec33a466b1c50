"""Column expressions over ``array<double>`` vectors, all evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from math import inf, ulp

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    get,
    greatest,
    hypot,
    isnull,
    lit,
    rint,
    sqrt,
    transform,
    when,
    zip_with,
)

from nearshelf.defaults import DECIMALS, DIM

Vector = Column | str


def _all_finite(vector: Vector) -> Column:
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array has
    # a null. Unlike higher-order functions, array_max and array_contains both support codegen.
    return (array_max(vector) < inf) & ~array_contains(vector, -inf)


def is_valid_vector(vector: Vector, dim: int = DIM) -> Column:
    """Check whether the vector has exactly ``dim`` components, all finite. Never returns null."""
    return ((array_size(vector) == dim) & _all_finite(vector)).eqNullSafe(True)


def vector_status(vector: Vector, dim: int = DIM) -> Column:
    """Return ``ok`` for a searchable vector, otherwise the first validation failure."""
    return (
        when(isnull(vector), "null_vector")
        .when(array_size(vector) != dim, "wrong_length")
        .when(_all_finite(vector), "ok")
        .otherwise("not_finite")
    )


def count_finite_components(vector: Vector) -> Column:
    """Count the components that are not null, NaN or infinite."""
    finite_components = F.filter(vector, lambda x: F.abs(x) < inf)
    return when(_all_finite(vector), array_size(vector)).otherwise(
        array_size(finite_components)
    )


def is_nonzero_vector(vector: Vector) -> Column:
    """Check whether any component is nonzero. This nearly always short-circuits on the first component."""
    return (get(vector, 0) != 0) | (array_max(vector) > 0) | (array_min(vector) < 0)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    # An expression inlined in a lambda is evaluated per component; binding it evaluates it once per row.
    return transform(array(value), func)[0]


def l2_norm(vector: Vector) -> Column:
    """Compute the Euclidean norm, even when squaring a component would overflow or underflow."""
    naive_norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    stable_norm = aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
    return _bind(
        naive_norm,
        lambda norm: when(norm.between(1e-140, 1e140), norm).otherwise(stable_norm),
    )


def _safe_norm(vector: Vector) -> Column:
    # Clamp to the smallest positive double to avoid division by zero; zero vectors still normalize to zero.
    return greatest(l2_norm(vector), lit(ulp(0.0)))


def l2_normalize(vector: Vector) -> Column:
    """Scale the vector to unit length. A zero vector stays zero."""
    return _bind(_safe_norm(vector), lambda norm: transform(vector, lambda x: x / norm))


def cosine_similarity(left: Vector, right: Vector) -> Column:
    """Compute the rounded cosine similarity of two vectors of any magnitude, or 0 if either is zero."""
    norms = array(_safe_norm(left), _safe_norm(right))
    products = _bind(
        norms,
        lambda norm: zip_with(left, right, lambda x, y: (x / norm[0]) * (y / norm[1])),
    )
    return F.round(aggregate(products, lit(0.0), lambda acc, x: acc + x), DECIMALS)


def to_distance(similarity: Column) -> Column:
    """Convert cosine similarity to cosine distance, or vice versa."""
    scale = 10.0**DECIMALS
    return rint((1 - similarity) * scale) / scale


def cosine_distance(left: Vector, right: Vector) -> Column:
    """Compute 1 - cosine similarity: 0 for the same direction, 2 for opposite directions, 1 if either vector is zero."""
    return to_distance(cosine_similarity(left, right))
