"""Exact integer division and range bucketing for integer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablerecon.functions.columns import column_at


def integer_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide with SQL's ``DIV``. The ``/`` operator uses doubles, losing precision on large ids."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor; exact for every 64-bit integer."""
    return integer_div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def key_range_id(key: str, width: int) -> Column:
    """Return the index of the ``width``-key range containing the key; key -1 is in range -1."""
    if width < 1:
        raise ValueError("a key range must be at least 1 wide")
    return floor_div(column_at(key), width)


def key_bucket(key: str, digits: int = 9, prefix_length: int = 3) -> Column:
    """Return the key's sign and first ``prefix_length`` digits after zero-padding to ``digits``.

    By default a bucket covers a million keys: 999999 is ``+000``, 1000000 ``+001``, -1 ``-000``.
    """
    value = column_at(key)
    sign = F.when(value < 0, "-").otherwise("+")
    # Strip the sign from the string, because abs overflows on the minimum bigint.
    magnitude = F.replace(value.cast("string"), F.lit("-"))
    return F.concat(sign, F.substring(F.lpad(magnitude, digits, "0"), 1, prefix_length))
