"""Binary search over a sorted array that is constant across rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, try_element_at, when


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count elements less than ``value`` by binary search in an ascending array no longer than ``max_length``."""
    steps = [
        str(1 << power) for power in reversed(range(max(max_length, 1).bit_length()))
    ]
    return aggregate(
        expr(f"array({', '.join(steps)})"),
        lit(0),
        lambda acc, step: when(
            try_element_at(sorted_array, acc + step) < value, acc + step
        ).otherwise(acc),
    )
