"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shopseg.functions.columns import (
    filled,
    lenient_date,
    nearest_centre,
    safe_ratio,
    seeded_uniform,
    squared_distance,
    zscore,
)

__all__ = [
    "filled",
    "lenient_date",
    "nearest_centre",
    "safe_ratio",
    "seeded_uniform",
    "squared_distance",
    "zscore",
]
