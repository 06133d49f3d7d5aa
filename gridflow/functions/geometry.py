"""Expressions for cell geometries: single-ring WKT polygons with integer planar coordinates in metres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POINT = r"-?\d{1,7} -?\d{1,7}"
# The possessive quantifier prevents the regex engine from recursing once per point.
_RING = rf"{_POINT}(?:, ?{_POINT}){{3,}}+"
_SINGLE_RING = rf"\A(?:POLYGON \(\({_RING}\)\)|MULTIPOLYGON \(\(\({_RING}\)\)\))\z"


def parse_ring_points(wkt: Column) -> Column:
    """Parse a single-ring polygon with at least four points into `(x, y)` structs. Return null for any other input."""
    points = F.regexp_extract_all(
        F.when(wkt.rlike(_SINGLE_RING), wkt), F.lit(_POINT), 0
    )
    return F.transform(
        points,
        lambda point: F.struct(
            F.substring_index(point, " ", 1).cast("long").alias("x"),
            F.substring_index(point, " ", -1).cast("long").alias("y"),
        ),
    )


def is_closed(ring: Column) -> Column:
    """Return true if the ring's first and last points are equal."""
    return F.element_at(ring, 1) == F.element_at(ring, -1)


def vertex_id(x: Column, y: Column) -> Column:
    """Encode a point as a unique non-negative id, assuming coordinates have at most seven digits."""
    limit = 10**7
    return (x + limit) * (2 * limit) + (y + limit)


def ring_moments(ring: Column) -> Column:
    """Compute the shoelace sums `(area2, x6, y6)`: twice the signed area and six times each first moment.

    Uses exact decimals because the moments of seven-digit coordinates overflow 64-bit integers.
    """
    decimal_type = "decimal(38,0)"

    def add_edge(acc: Column, index: Column) -> Column:
        start = F.get(ring, index - 1)
        end = F.get(ring, index)
        cross = (start.x * end.y - end.x * start.y).cast("decimal(16,0)")
        return F.struct(
            (acc.area2 + cross).cast(decimal_type).alias("area2"),
            (acc.x6 + cross * (start.x + end.x)).cast(decimal_type).alias("x6"),
            (acc.y6 + cross * (start.y + end.y)).cast(decimal_type).alias("y6"),
        )

    zeros = F.struct(
        *(F.lit(0).cast(decimal_type).alias(name) for name in ("area2", "x6", "y6"))
    )
    return F.aggregate(F.sequence(F.lit(1), F.array_size(ring) - 1), zeros, add_edge)


def doubled_box_centre(coordinates: Column) -> Column:
    """Return twice the midpoint of the coordinate range. Doubling keeps it an integer, so distances compare exactly."""
    return F.array_min(coordinates) + F.array_max(coordinates)
