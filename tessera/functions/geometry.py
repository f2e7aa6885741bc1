"""Planar geometry as Spark Column expressions: WKT polygons, edges, containment, area.

Polygons are parsed without a geometry library: the innermost parenthesized
groups of a WKT string are its rings, and a ring preceded by an extra ``(``
starts a new polygon part.  Containment is the even-odd rule over all ring
edges with the boundary excluded; it has no division, so it cannot fail under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import strip_space

# One ring: an optional extra "(" (start of a part), then "( x y, x y, ... )".
_RING_PATTERN = r"(\(?)\s*\(([^()]*)\)"

POLYGON_KINDS = ("POLYGON", "MULTIPOLYGON")

# The brackets of a whole line.  Possessive repeats keep matching iterative on long lines.
_RING = r"\([^()]*+\)"
_PART = rf"\(\s*+{_RING}(?:\s*+,\s*+{_RING})*+\s*+\)"
_WHOLE_LINE = (
    rf"(?i)\A\s*+(?:POLYGON\s*+{_PART}|MULTIPOLYGON\s*+\(\s*+{_PART}(?:\s*+,\s*+{_PART})*+\s*+\))\s*+\z"
)


# A vertex: two white-space separated fields.
_VERTEX_PATTERN = r"^\s*(\S+)\s+(\S+)\s*$"


def _vertex(text: Column) -> Column:
    x = F.regexp_extract(text, _VERTEX_PATTERN, 1).try_cast("double")
    y = F.regexp_extract(text, _VERTEX_PATTERN, 2).try_cast("double")
    return F.when(text.rlike(_VERTEX_PATTERN), F.struct(x.alias("x"), y.alias("y")))


def wkt_kind(wkt: Column) -> Column:
    """The upper-cased leading keyword, e.g. ``POLYGON``."""
    return F.upper(F.regexp_extract(strip_space(wkt), r"^([A-Za-z]+)", 1))


def wkt_complete(wkt: Column) -> Column:
    """Whether the line is one polygon or multipolygon with nothing missing, left over or cut off."""
    return F.coalesce(strip_space(wkt).rlike(_WHOLE_LINE), F.lit(False))


def wkt_rings(wkt: Column) -> Column:
    """Every ring of every part, in file order, as ``array<array<struct<x, y>>>``."""
    ring_texts = F.regexp_extract_all(wkt, F.lit(_RING_PATTERN), 2)
    return F.transform(ring_texts, lambda r: F.transform(F.split(r, ","), _vertex))


def wkt_part_starts(wkt: Column) -> Column:
    """Per ring, true when it opens a new polygon part (an outer ring)."""
    return F.transform(F.regexp_extract_all(wkt, F.lit(_RING_PATTERN), 1), lambda m: m == "(")


def is_finite(v: Column) -> Column:
    """Neither null nor NaN nor infinite."""
    return F.coalesce(F.abs(v) < float("inf"), F.lit(False))  # NaN compares as larger than any number


def rings_valid(kind: Column, rings: Column, starts: Column) -> Column:
    """A POLYGON or MULTIPOLYGON whose rings all parse, are finite and closed and have 4+ vertices."""

    def ring_ok(r: Column) -> Column:
        return (
            (F.size(r) >= 4)
            & F.forall(r, lambda v: v.isNotNull() & is_finite(v["x"]) & is_finite(v["y"]))
            & (F.get(r, 0) == F.get(r, F.size(r) - 1))
        )

    return (
        kind.isin(*POLYGON_KINDS)
        & (F.size(rings) > 0)
        & F.coalesce(F.get(starts, 0), F.lit(False))
        & F.forall(rings, ring_ok)
    )


def _coords(rings: Column, axis: str) -> Column:
    return F.flatten(F.transform(rings, lambda r: F.transform(r, lambda v: v[axis])))


def bbox(rings: Column) -> list[Column]:
    """``xmin, ymin, xmax, ymax`` over all vertices."""
    xs, ys = _coords(rings, "x"), _coords(rings, "y")
    return [
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    ]


def edges(rings: Column) -> Column:
    """All ring edges as ``array<struct<ax, ay, bx, by>>`` (rings are closed)."""

    def ring_edges(r: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(r) - 1),
            lambda i: F.struct(
                F.get(r, i - 1)["x"].alias("ax"),
                F.get(r, i - 1)["y"].alias("ay"),
                F.get(r, i)["x"].alias("bx"),
                F.get(r, i)["y"].alias("by"),
            ),
        )

    return F.flatten(F.transform(rings, ring_edges))


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one closed ring."""
    twice = F.aggregate(
        F.sequence(F.lit(1), F.size(ring) - 1),
        F.lit(0.0),
        lambda acc, i: acc
        + F.get(ring, i - 1)["x"] * F.get(ring, i)["y"]
        - F.get(ring, i)["x"] * F.get(ring, i - 1)["y"],
    )
    return F.abs(twice) / 2


def polygon_area(rings: Column, starts: Column) -> Column:
    """Outer rings add their area, holes subtract theirs."""
    signed = F.zip_with(rings, starts, lambda r, s: F.when(s, ring_area(r)).otherwise(-ring_area(r)))
    return F.aggregate(signed, F.lit(0.0), lambda acc, a: acc + a)


def edge_distance(e: Column, px: Column, py: Column) -> Column:
    """Distance of point ``(px, py)`` to the nearest point of edge ``e``."""
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
    along = F.coalesce(F.try_divide((px - e["ax"]) * dx + (py - e["ay"]) * dy, dx * dx + dy * dy), F.lit(0.0))
    t = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(e["ax"] + t * dx - px, e["ay"] + t * dy - py)


def edges_near(cell_edges: Column, y_lo: Column, y_hi: Column, x_lo: Column, margin: Column) -> Column:
    """Edges a rightward ray from a point of the cell could touch or cross.

    Keeps edges whose y-range meets ``[y_lo, y_hi]`` and that reach ``x_lo`` or
    further right, all widened by ``margin``.  Keeping extra edges is always
    safe because the containment test is exact.
    """
    return F.filter(
        cell_edges,
        lambda e: (F.greatest(e["ay"], e["by"]) >= y_lo - margin)
        & (F.least(e["ay"], e["by"]) <= y_hi + margin)
        & (F.greatest(e["ax"], e["bx"]) >= x_lo - margin),
    )


def edges_in_box(cell_edges: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Edges whose bounding box meets the rectangle ``[x0, x1] x [y0, y1]``."""
    return F.filter(
        cell_edges,
        lambda e: (F.greatest(e["ax"], e["bx"]) >= x0)
        & (F.least(e["ax"], e["bx"]) <= x1)
        & (F.greatest(e["ay"], e["by"]) >= y0)
        & (F.least(e["ay"], e["by"]) <= y1),
    )


def containment(cell_edges: Column, px: Column, py: Column) -> Column:
    """Struct ``inside, on_edge`` for point ``(px, py)`` against the edges.

    For edge (a, b) let ``c = (bx - ax)(py - ay) - (by - ay)(px - ax)``.  The
    point is on the edge if ``c = 0`` within the edge's box; the edge is
    crossed by the rightward ray if ``(ay > py) != (by > py)`` and
    ``(c > 0) = (by > ay)``.  Inside means off every edge with an odd number
    of crossings.  Both tests need ``py`` within the edge's y-range, so a cheap
    filter on that runs first and the full test sees only a few edges.
    """
    level = F.filter(cell_edges, lambda e: (F.least(e["ay"], e["by"]) <= py) & (F.greatest(e["ay"], e["by"]) >= py))

    def cross(e: Column) -> Column:
        return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])

    on_edge = F.exists(
        level,
        lambda e: (cross(e) == 0) & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"])),
    )
    crossings = F.size(
        F.filter(level, lambda e: ((e["ay"] > py) != (e["by"] > py)) & ((cross(e) > 0) == (e["by"] > e["ay"])))
    )
    return F.struct((~on_edge & (crossings % 2 == 1)).alias("inside"), on_edge.alias("on_edge"))
