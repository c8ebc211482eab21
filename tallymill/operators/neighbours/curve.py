"""A Z-order (Morton) curve over the unbounded plane that largely preserves spatial locality.

The curve needs no bounding box. Points are ordered by ring, where a ring holds the points of a
quadrant whose larger absolute coordinate has the same binary exponent. Precision is therefore
relative to each point's magnitude, and outliers cannot reduce the resolution for other points.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, lit, log2, shiftright

# Half the mantissa bits of a double, and the number of possible exponents.
_BITS_PER_AXIS = 26
_EXPONENT_COUNT = 2048

# Points closer to the origin than this are assigned to the innermost ring.
_MIN_MAGNITUDE = 1e-150

# Shifts and masks that insert a zero bit before each bit of a 32-bit integer.
_BIT_INTERLEAVE_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def sort_along_curve(points: DataFrame, x: str, y: str) -> DataFrame:
    """Sort points along the Z-order curve. Coordinates must be finite."""
    exponent = floor(log2(greatest(F.abs(x), F.abs(y), lit(_MIN_MAGNITUDE))))
    quadrant = 2 * (col(x) < 0).cast("int") + (col(y) < 0).cast("int")
    resolution = F.pow(lit(2.0), exponent + 1 - 2 * _BITS_PER_AXIS)
    df = points.withColumns(
        {"_ring": quadrant * _EXPONENT_COUNT + exponent, "_unit": resolution}
    )

    bit_columns = {}
    for name, axis in [("_x", x), ("_y", y)]:
        quantized = floor(F.abs(axis) / col("_unit"))
        bit_columns[f"{name}_high"] = shiftright(quantized, _BITS_PER_AXIS)
        bit_columns[f"{name}_low"] = quantized % (1 << _BITS_PER_AXIS)
    df = df.withColumns(bit_columns)
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        spread = {
            name: expr(f"({name} | {name} << {shift}) & {mask}") for name in bit_columns
        }
        df = df.withColumns(spread)

    df = df.selectExpr(
        "*", "2 * _x_high + _y_high AS _high", "2 * _x_low + _y_low AS _low"
    )
    return df.orderBy("_ring", "_high", "_low", x, y).select(*points.columns)
