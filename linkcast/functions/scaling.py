"""Min-max scaling against the ``y_min`` and ``y_max`` columns of the same row."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def spread() -> Column:
    """Return ``y_max - y_min``, or 1 for a constant series."""
    y_min, y_max = col("y_min"), col("y_max")
    return when(y_max > y_min, y_max - y_min).otherwise(1.0)


def scale(value: Column) -> Column:
    """Map ``y_min`` to 0 and ``y_max`` to 1, without clipping."""
    return (value - col("y_min")) / spread()


def unscale(scaled: Column) -> Column:
    """Convert a scaled value back to the original traffic units."""
    return scaled * spread() + col("y_min")
