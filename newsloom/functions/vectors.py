"""Dense vectors as ``array<double>``, and their conversion to packed text and MLlib vectors."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    exists,
    isnan,
    lit,
    size,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from newsloom.functions.arrays import let_bind
from newsloom.functions.weights import ratio_or_zero


def serialize_vector(values: Column) -> Column:
    """Serialize to comma-separated text that :func:`deserialize_vector` parses losslessly."""
    return array_join(values.cast("array<double>").cast("array<string>"), ",", "null")


def deserialize_vector(text: Column) -> Column:
    """Parse comma-separated numbers. Non-numeric values become null elements."""
    parts = when(text == "", array()).otherwise(split(text, ","))
    return transform(parts, lambda part: part.try_cast("double"))


def to_ml_vector(values: Column) -> Column:
    """Convert an array with no null elements to a dense MLlib vector; null stays null."""
    return when(values.isNotNull(), array_to_vector(values))


def from_ml_vector(vector: Column) -> Column:
    """A dense or sparse MLlib vector as ``array<double>``; null stays null."""
    return when(vector.isNotNull(), vector_to_array(vector))


def vector_rejection_reason(values: Column) -> Column:
    """Return the reason a vector is invalid, or null if it is valid."""
    return (
        when(values.isNull(), "missing")
        .when(size(values) == 0, "empty")
        .when(exists(values, lambda x: x.isNull() | isnan(x)), "not_a_number")
        .when(exists(values, lambda x: F.abs(x) == float("inf")), "infinite")
    )


def multiply(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise product, for example of a TF and an IDF vector."""
    return zip_with(left, right, lambda a, b: a * b)


def dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(multiply(left, right), lit(0.0), lambda acc, x: acc + x)


def l2_norm(values: Column | str) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(values: Column | str) -> Column:
    """Scale a vector to unit length. A zero vector stays zero."""
    return let_bind(
        l2_norm(values),
        lambda norm: transform(values, lambda x: ratio_or_zero(x, norm)),
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two equal-length vectors, or 0 if either is a zero vector."""
    return ratio_or_zero(dot(left, right), l2_norm(left) * l2_norm(right))
