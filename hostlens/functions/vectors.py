"""Arithmetic on fixed-length vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, try_divide


def dot(left: Column, right: Column, length: int) -> Column:
    """Compute the double-precision dot product of two arrays of ``length`` numbers.

    The sum is unrolled because higher-order array functions don't support code generation.
    """
    return sum(
        (left[i].cast("double") * right[i].cast("double") for i in range(length)),
        lit(0.0),
    )


def normalize_vector(vector: Column, norm: Column, length: int) -> Column:
    """Divide the vector by its norm, in double precision."""
    return array(*(try_divide(vector[i].cast("double"), norm) for i in range(length)))
