"""Arithmetic that the built-in functions lack."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Exact division cut toward zero, as a ``bigint``. The ``/`` operator goes through doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def bigint_array(values: Iterable[int]) -> Column:
    """A constant array. It is sent as one string, where ``lit`` would call the JVM for each element."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def argmax(values: Iterable[Column]) -> Column:
    """Where the largest of the values stands, counted from 0; ties take the first."""
    ranked = [
        F.struct(value.alias("value"), F.lit(-place).alias("earliness"))
        for place, value in enumerate(values)
    ]
    return -F.array_max(F.array(*ranked))["earliness"]
