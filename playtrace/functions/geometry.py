"""Column expressions for positions on the 3D game grid."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
POSITION = tuple(f"position_{axis}" for axis in AXES)
CENTROID = tuple(f"centroid_{axis}" for axis in AXES)

# Inclusive bounds for each axis of the game grid.
GRID_MIN = -100.0
GRID_MAX = 100.0


def alias_axes(columns: tuple[str, ...], data_type: str = "float") -> list[Column]:
    """Cast three coordinate columns and alias them as ``x``, ``y`` and ``z``."""
    return [
        F.col(column).cast(data_type).alias(axis) for column, axis in zip(columns, AXES)
    ]


def distance(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance between two structs with ``x``, ``y`` and ``z`` fields.

    Coordinates are subtracted in their input precision and squared as doubles.
    """
    deltas = [(a[axis] - b[axis]).cast("double") for axis in AXES]
    return F.sqrt(reduce(add, (delta * delta for delta in deltas)))


def off_grid(low: float = GRID_MIN, high: float = GRID_MAX) -> Column:
    """Check whether any heartbeat coordinate is out of bounds, ignoring null coordinates."""
    out_of_bounds = reduce(or_, (~F.col(axis).between(low, high) for axis in POSITION))
    return F.coalesce(out_of_bounds, F.lit(False))


def snap_to_grid(axis: str, low: float = GRID_MIN, high: float = GRID_MAX) -> Column:
    """Clamp a coordinate to the grid and round half to even at three decimals, preserving nulls."""
    value = F.col(axis).cast("double")
    clamped = F.when(value < low, low).when(value > high, high).otherwise(value)
    # A float times 1000 is exact as a double, so only exact ties round to even. Adding 0.0 normalizes -0.0.
    return (F.rint(clamped * 1000) / 1000 + 0.0).cast("float")
