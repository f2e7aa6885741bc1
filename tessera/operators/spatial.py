"""Point-in-polygon counting of geotagged posts per district.

Posts are first collapsed into weighted locations, so a venue that holds a
tenth of all posts becomes one row before any join.  Districts are split into
cells; every (district, cell) row carries only the edges that a rightward ray
from that cell can meet.  Locations join district cells on the cell key, by
broadcast or by shuffle, and an exact even-odd test decides containment.

Cell schemes:

* ``grid``  - square cells; a district much wider than most gets cells twice, four times, ... as wide,
* ``tiles`` - quantile tiles of the location distribution, cut on x and then on
  y within each strip (sort-tile-recursive), so busy areas get small tiles,
* ``strips`` - horizontal bands only, the simplest scheme.

Join strategies combine a scheme with a physical plan: ``broadcast`` ships
the district cells to every task (after a size check), ``shuffle`` lets both
sides exchange on the cell key (adaptive execution splits skewed cells), and
``copartitioned`` repartitions both sides on the salted cell key with the same
partition count before joining.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions.timefns import utc_date, utc_hour_start
from tessera.session import shared_dir

# Join strategies written by the district counting job: (scheme, plan).
STRATEGIES = {
    "strips_broadcast": ("strips", "broadcast"),
    "grid_broadcast": ("grid", "broadcast"),
    "grid_shuffle": ("grid", "shuffle"),
    "grid_copartitioned": ("grid", "copartitioned"),
    "tiles_broadcast": ("tiles", "broadcast"),
    "tiles_shuffle": ("tiles", "shuffle"),
    "tiles_copartitioned": ("tiles", "copartitioned"),
}
DEFAULT_STRATEGY = "grid_broadcast"

# Upper bound on edges (summed over district cells) that may be broadcast.
MAX_BROADCAST_EDGES = 2_000_000

# Grid cells along a district's longer side; beyond this its cells double in width.
MAX_CELLS_PER_SIDE = 64

LEVELS = 4096  # more than the doublings between any two numbers

EDGE_ARRAY = "array<struct<ax:double,ay:double,bx:double,by:double>>"


# ---------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------


def parse_districts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) district lines.

    Valid rows: ``district_id, rings, starts, n_parts, xmin, ymin, xmax, ymax``.
    Rejected rows keep ``line_no, wkt``.  Each step is its own projection so
    that the ring parse runs once per line, not once per use.
    """
    parsed = lines.select(
        "line_no", "wkt", G.wkt_kind(F.col("wkt")).alias("kind"),
        G.wkt_rings(F.col("wkt")).alias("rings"), G.wkt_part_starts(F.col("wkt")).alias("starts"),
    )
    checked = parsed.select(
        "*", (G.wkt_complete(F.col("wkt")) & F.coalesce(
            G.rings_valid(F.col("kind"), F.col("rings"), F.col("starts")), F.lit(False)
        )).alias("ok")
    )
    valid = checked.where("ok").select(
        F.col("line_no").alias("district_id"),
        "rings",
        "starts",
        F.size(F.filter("starts", lambda s: s)).cast("int").alias("n_parts"),
        *G.bbox(F.col("rings")),
    )
    rejected = checked.where(~F.col("ok")).select("line_no", "wkt")
    return valid, rejected


def weighted_points(posts: DataFrame) -> DataFrame:
    """Distinct ``(x, y)`` with ``weight``, the number of posts there (null coordinates skipped)."""
    usable = posts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return usable.groupBy("x", "y").agg(F.count(F.lit(1)).alias("weight"))


def point_extent(posts: DataFrame) -> DataFrame:
    """One row: usable posts, distinct locations, bounding box and skipped rows."""
    usable = F.col("x").isNotNull() & F.col("y").isNotNull()
    return posts.agg(
        F.count_if(usable).alias("n_posts"),
        F.count_distinct(F.when(usable, F.struct("x", "y"))).alias("n_locations"),
        F.min(F.when(usable, F.col("x"))).alias("xmin"),
        F.max(F.when(usable, F.col("x"))).alias("xmax"),
        F.min(F.when(usable, F.col("y"))).alias("ymin"),
        F.max(F.when(usable, F.col("y"))).alias("ymax"),
        F.count_if(~usable).alias("n_skipped"),
    )


def district_areas(polygons: DataFrame) -> DataFrame:
    """``district_id, n_parts, n_vertices, area``: outer rings minus holes, parts summed."""
    n_vertices = F.aggregate(F.transform("rings", F.size), F.lit(0), lambda a, n: a + n)
    return polygons.select(
        "district_id", "n_parts", n_vertices.cast("int").alias("n_vertices"),
        G.polygon_area(F.col("rings"), F.col("starts")).alias("area"),
    )


# ---------------------------------------------------------------------------
# Cell schemes
# ---------------------------------------------------------------------------


@dataclass
class CellScheme:
    """How points and districts are keyed to cells ``(cx, cy)``.

    A grid may have cells of several sizes, ``size`` times a power of two.  ``levels`` lists
    the powers in use; ``cx`` then also tells cells of different levels apart.
    """

    kind: str
    size: float = 0.0
    levels: tuple[int, ...] = (0,)
    x_cuts: list[float] | None = None
    y_cuts: list[list[float]] | None = None

    def keyed(self, points: DataFrame) -> DataFrame:
        """``points`` with the ``cx`` and ``cy`` of their cell, one row for each level of a grid."""
        if self.kind == "grid":
            def cell(level: int) -> Column:
                size = self.size * 2**level
                return F.struct((F.floor(F.col("x") / size) * LEVELS + level).alias("cx"), F.floor(F.col("y") / size).alias("cy"))

            cells = F.explode(F.array(*[cell(level) for level in self.levels])) if len(self.levels) > 1 else cell(self.levels[0])
            return points.withColumn("cell", cells).select(*points.columns, "cell.cx", "cell.cy")
        cx, cy = self.point_cell(F.col("x"), F.col("y"))
        return points.withColumn("cx", cx).withColumn("cy", cy)

    def point_cell(self, x: Column, y: Column) -> tuple[Column, Column]:
        if self.kind == "strips":
            return F.lit(0).cast("long"), F.floor(y / self.size)
        strip = _rank_in(F.lit(self.x_cuts), x)
        cuts = F.get(F.lit(self.y_cuts), strip.cast("int"))
        return strip, _rank_in(cuts, y)

    def district_cells(self, polygons: DataFrame) -> DataFrame:
        """One row per (district, cell) its box touches.

        A cell that no edge passes through is ``uniform``: all its points
        share one answer, decided here once from the cell's centre, and it
        carries no edges.  Other cells carry the edges a rightward ray from
        inside them can meet.
        """
        n = int(polygons.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        d = (
            polygons.repartition(n, "district_id")
            .withColumn("edges", G.edges(F.col("rings")))
            .select("district_id", "xmin", "ymin", "xmax", "ymax", "edges")
        )
        if self.kind in ("grid", "strips"):
            s = F.lit(self.size)
            if self.kind == "grid":
                d = d.withColumn("level", grid_level(self.size))
                s = self.size * F.pow(F.lit(2.0), F.col("level"))
                d = d.withColumn("cx", F.explode(F.sequence(F.floor(F.col("xmin") / s), F.floor(F.col("xmax") / s))))
                x_lo, x_hi = F.col("cx") * s, (F.col("cx") + 1) * s
            else:
                d = d.withColumn("cx", F.lit(0).cast("long"))
                x_lo, x_hi = F.lit(-math.inf), F.lit(math.inf)
            d = d.withColumn("cy", F.explode(F.sequence(F.floor(F.col("ymin") / s), F.floor(F.col("ymax") / s))))
            y_lo, y_hi = F.col("cy") * s, (F.col("cy") + 1) * s
        else:
            xc = F.lit(self.x_cuts)
            d = d.withColumn(
                "cx", F.explode(F.sequence(_rank_in(xc, F.col("xmin")), _rank_in(xc, F.col("xmax"))))
            )
            cuts = F.get(F.lit(self.y_cuts), F.col("cx").cast("int"))
            d = d.withColumn("cuts", cuts).withColumn(
                "cy", F.explode(F.sequence(_rank_in(F.col("cuts"), F.col("ymin")), _rank_in(F.col("cuts"), F.col("ymax"))))
            )
            x_lo = F.coalesce(F.get(xc, F.col("cx").cast("int") - 1), F.lit(-math.inf))
            x_hi = F.coalesce(F.get(xc, F.col("cx").cast("int")), F.lit(math.inf))
            y_lo = F.coalesce(F.get(F.col("cuts"), F.col("cy").cast("int") - 1), F.lit(-math.inf))
            y_hi = F.coalesce(F.get(F.col("cuts"), F.col("cy").cast("int")), F.lit(math.inf))
        span = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"), F.lit(1.0))
        margin = span * 1e-6
        # The part of the cell inside the district's box, widened by the margin.
        key = F.col("cx") * LEVELS + F.col("level") if self.kind == "grid" else F.col("cx")
        bounded = d.select(
            "district_id", key.alias("cx"), "cy", "xmin", "ymin", "xmax", "ymax", "edges",
            (F.greatest(x_lo, F.col("xmin")) - margin).alias("rx0"),
            (F.least(x_hi, F.col("xmax")) + margin).alias("rx1"),
            (F.greatest(y_lo, F.col("ymin")) - margin).alias("ry0"),
            (F.least(y_hi, F.col("ymax")) + margin).alias("ry1"),
        )
        zero = F.lit(0.0)
        near = G.edges_near(F.col("edges"), F.col("ry0"), F.col("ry1"), F.col("rx0"), zero)
        with_near = bounded.select(
            "district_id", "cx", "cy", "xmin", "ymin", "xmax", "ymax", "rx0", "rx1", "ry0", "ry1", near.alias("near")
        )
        through = G.edges_in_box(F.col("near"), F.col("rx0"), F.col("ry0"), F.col("rx1"), F.col("ry1"))
        staged = with_near.select("*", (F.size(through) == 0).alias("uniform"))
        centre = G.containment(
            F.col("near"), (F.col("rx0") + F.col("rx1")) / 2, (F.col("ry0") + F.col("ry1")) / 2
        )["inside"]
        cells = staged.select(
            "district_id", "cx", "cy", "xmin", "ymin", "xmax", "ymax", "uniform",
            (F.col("uniform") & centre).alias("status"),
            F.when(F.col("uniform"), F.array().cast(EDGE_ARRAY))
            .otherwise(F.col("near")).alias("edges"),
        )
        # Uniform cells outside the district stay: filtering them here would
        # be pushed below the projections above and recompute all of them.
        return cells


def _rank_in(cuts: Column, v: Column) -> Column:
    """Number of cut values <= v: the index of v's interval among sorted cuts."""
    return F.size(F.filter(cuts, lambda c: c <= v)).cast("long")


def grid_level(size: float) -> Column:
    """By how many doublings of ``size`` a district's cells grow so that few enough cover it."""
    width = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    return F.greatest(F.lit(0), F.ceil(F.log2(width / (size * MAX_CELLS_PER_SIDE)))).cast("int")


def grid_scheme(polygons: DataFrame, cells_per_side: int = 8) -> CellScheme:
    """Cells about an eighth of a typical district's width, and larger ones where districts need them."""
    stats = polygons.agg(
        F.percentile_approx(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")), 0.5).alias("w")
    ).first()
    width = stats["w"] if stats and stats["w"] else 1.0
    size = max(float(width) / cells_per_side, 1e-9)
    levels = polygons.select(F.coalesce(grid_level(size), F.lit(0)).alias("level")).distinct().collect()  # one row per doubling
    return CellScheme("grid", size=size, levels=tuple(sorted(r["level"] for r in levels)) or (0,))


def strip_scheme(polygons: DataFrame, strips_per_district: int = 16) -> CellScheme:
    """Horizontal bands about a sixteenth of a typical district's height."""
    stats = polygons.agg(F.percentile_approx(F.col("ymax") - F.col("ymin"), 0.5).alias("h")).first()
    height = stats["h"] if stats and stats["h"] else 1.0
    return CellScheme("strips", size=max(float(height) / strips_per_district, 1e-9))


def tile_scheme(points: DataFrame, n_strips: int = 32, tiles_per_strip: int = 32) -> CellScheme:
    """Sort-tile-recursive cuts from approximate quantiles of the locations.

    x is cut into ``n_strips`` strips of equal location count, then y within
    each strip; the outer tiles are unbounded.  Only the cut values (a fixed,
    small number) reach the driver.
    """
    qs = [i / n_strips for i in range(1, n_strips)]
    x_cuts = points.agg(F.percentile_approx("x", qs, 10_000).alias("c")).first()["c"] or []
    x_cuts = sorted(set(float(c) for c in x_cuts))
    strip = _rank_in(F.lit(x_cuts) if x_cuts else F.array().cast("array<double>"), F.col("x"))
    yq = [i / tiles_per_strip for i in range(1, tiles_per_strip)]
    rows = points.groupBy(strip.alias("s")).agg(F.percentile_approx("y", yq, 10_000).alias("c")).collect()
    by_strip = {r["s"]: sorted(set(float(c) for c in (r["c"] or []))) for r in rows}
    y_cuts = [by_strip.get(i, []) for i in range(len(x_cuts) + 1)]
    return CellScheme("tiles", x_cuts=x_cuts, y_cuts=y_cuts)


def make_scheme(kind: str, polygons: DataFrame, points: DataFrame) -> CellScheme:
    if kind == "grid":
        return grid_scheme(polygons)
    if kind == "strips":
        return strip_scheme(polygons)
    if kind == "tiles":
        return tile_scheme(points)
    raise ValueError(f"unknown cell scheme {kind!r}")


# ---------------------------------------------------------------------------
# Join
# ---------------------------------------------------------------------------


def _cells_per_district(scheme: CellScheme) -> Column:
    """An upper bound on the cells a district's box touches under ``scheme``."""
    if scheme.kind == "grid":
        s = scheme.size * F.pow(F.lit(2.0), grid_level(scheme.size))
        nx = F.floor(F.col("xmax") / s) - F.floor(F.col("xmin") / s) + 1
        ny = F.floor(F.col("ymax") / s) - F.floor(F.col("ymin") / s) + 1
        return nx * ny
    if scheme.kind == "strips":
        return F.floor(F.col("ymax") / scheme.size) - F.floor(F.col("ymin") / scheme.size) + 1
    return F.lit((len(scheme.x_cuts or []) + 1) * (max((len(c) for c in scheme.y_cuts or [[]]), default=0) + 1))


def broadcast_ok(polygons: DataFrame, scheme: CellScheme, max_edges: int) -> bool:
    """True when the district cells certainly hold at most ``max_edges`` edges.

    The bound (edges per district times cells per district) comes from one
    aggregate over the districts, without building the cells.
    """
    n_edges = F.aggregate(F.transform("rings", lambda r: F.size(r) - 1), F.lit(0), lambda a, n: a + n)
    bound = polygons.agg(F.sum(n_edges.cast("double") * _cells_per_district(scheme)).alias("n")).first()["n"]
    return (bound or 0) <= max_edges


def candidate_pairs(
    points: DataFrame,
    polygons: DataFrame,
    strategy: str = DEFAULT_STRATEGY,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
    scheme: CellScheme | None = None,
    cell_salts: int = 8,
) -> DataFrame:
    """(location, district) pairs whose cells meet, with ``inside`` and ``on_edge``.

    ``points`` has ``x, y`` and any further columns, which are carried along.
    """
    kind, plan = STRATEGIES[strategy]
    scheme = scheme or make_scheme(kind, polygons, points)
    cells = scheme.district_cells(polygons)
    keyed = scheme.keyed(points)
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if plan == "broadcast" and broadcast_ok(polygons, scheme, max_broadcast_edges):
        # Locations are few bytes but each costs an exact test: spread them over
        # an explicit number of tasks so they are not coalesced into a few.
        joined = keyed.repartition(n, "x", "y").join(F.broadcast(cells), ["cx", "cy"])
    elif plan == "copartitioned":
        # A dense cell may hold a large share of all locations: spread each
        # cell's locations over ``cell_salts`` salts and repeat the (small)
        # district cells once per salt, so one cell never lands in one task.
        salted = keyed.withColumn("salt", F.pmod(F.xxhash64("x", "y"), F.lit(cell_salts)).cast("int"))
        repeated = cells.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(cell_salts - 1))))
        keys = ["cx", "cy", "salt"]
        joined = salted.repartition(n, *keys).join(repeated.repartition(n, *keys), keys).drop("salt")
    else:
        joined = keyed.join(cells.hint("shuffle_hash"), ["cx", "cy"])
    in_box = F.col("x").between(F.col("xmin"), F.col("xmax")) & F.col("y").between(F.col("ymin"), F.col("ymax"))
    decided = F.struct(F.col("status").alias("inside"), F.lit(False).alias("on_edge"))
    test = F.when(F.col("uniform"), decided).otherwise(G.containment(F.col("edges"), F.col("x"), F.col("y")))
    carried = [c for c in points.columns]
    return joined.where(in_box).select(*carried, "district_id", test.alias("t")).select(
        *carried, "district_id", F.col("t.inside").alias("inside"), F.col("t.on_edge").alias("on_edge")
    )


def point_district_matches(points: DataFrame, polygons: DataFrame, strategy: str = DEFAULT_STRATEGY) -> DataFrame:
    """``x, y, district_id, weight`` for each location strictly inside a district."""
    pairs = candidate_pairs(points, polygons, strategy)
    return pairs.where("inside").select("x", "y", "district_id", "weight")


def posts_per_district(matches: DataFrame) -> DataFrame:
    """``district_id, n_posts``: the summed weights of locations inside each district."""
    return matches.groupBy("district_id").agg(F.sum("weight").cast("long").alias("n_posts"))


def unmatched_posts(points: DataFrame, polygons: DataFrame, strategy: str = DEFAULT_STRATEGY) -> DataFrame:
    """Locations inside no district, flagged when they lie on some district boundary."""
    pairs = candidate_pairs(points, polygons, strategy)
    flags = pairs.groupBy("x", "y").agg(
        F.max(F.col("inside").cast("int")).alias("any_inside"), F.max(F.col("on_edge").cast("int")).alias("any_edge")
    )
    joined = points.join(flags, ["x", "y"], "left")
    return joined.where(F.coalesce(F.col("any_inside"), F.lit(0)) == 0).select(
        "x", "y", "weight", (F.coalesce(F.col("any_edge"), F.lit(0)) == 1).alias("on_boundary")
    )


# ---------------------------------------------------------------------------
# Nearest district
# ---------------------------------------------------------------------------

RUN_EDGES = 16      # neighbouring edges of a ring that share a bounding box
TOLERANCE = 1e-6    # distances in metres that count as equal


def edge_runs(polygons: DataFrame) -> DataFrame:
    """``district_id``, ``run`` (up to ``RUN_EDGES`` edges in a row) and its box ``x0, y0, x1, y1``."""
    rings = polygons.select("district_id", F.explode("rings").alias("ring")).select(
        "district_id", G.edges(F.array("ring")).alias("edges")
    )
    starts = F.explode(F.sequence(F.lit(1), F.size("edges"), F.lit(RUN_EDGES)))
    runs = rings.withColumn("start", starts).select("district_id", F.slice("edges", F.col("start"), F.lit(RUN_EDGES)).alias("run"))
    ends = lambda a, b: F.concat(F.transform("run", lambda e: e[a]), F.transform("run", lambda e: e[b]))
    return runs.select(
        "*", F.array_min(ends("ax", "bx")).alias("x0"), F.array_min(ends("ay", "by")).alias("y0"),
        F.array_max(ends("ax", "bx")).alias("x1"), F.array_max(ends("ay", "by")).alias("y1"),
    )


def nearest_within(points: DataFrame, runs: DataFrame, reach: float) -> DataFrame:
    """``x, y, distance, district_id`` of the nearest district of every point that has one within ``reach``.

    Runs are keyed to all square cells of width ``reach`` that lie within ``reach`` of their box, so
    a point finds every edge that near in its own cell.  Boxes rule most runs out before edges are measured.
    """
    first = lambda low: F.floor((F.col(low) - reach) / reach)
    last = lambda high: F.floor((F.col(high) + reach) / reach)
    cells = runs.withColumn("cx", F.explode(F.sequence(first("x0"), last("x1")))).withColumn(
        "cy", F.explode(F.sequence(first("y0"), last("y1")))
    )
    box = F.struct("district_id", "run", "x0", "y0", "x1", "y1")
    near = cells.groupBy("cx", "cy").agg(F.collect_list(box).alias("runs")).checkpoint()
    n_edges = RUN_EDGES * (near.agg(F.sum(F.size("runs"))).first()[0] or 0)
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x, y, zero = F.col("x"), F.col("y"), F.lit(0.0)
    nearest = lambda r: F.hypot(F.greatest(r["x0"] - x, x - r["x1"], zero), F.greatest(r["y0"] - y, y - r["y1"], zero))
    farthest = lambda r: F.hypot(F.greatest(x - r["x0"], r["x1"] - x), F.greatest(y - r["y0"], r["y1"] - y))
    keyed = points.select("x", "y", F.floor(x / reach).alias("cx"), F.floor(y / reach).alias("cy"))
    # Few bytes but much to measure: an explicit number of tasks, over which a crowded cell is spread.
    if n_edges <= MAX_BROADCAST_EDGES:
        found = keyed.repartition(n, "x", "y").join(F.broadcast(near), ["cx", "cy"])
    else:
        keys, salts = ["cx", "cy", "salt"], F.sequence(F.lit(0), F.lit(7))
        salted = keyed.withColumn("salt", F.pmod(F.xxhash64("x", "y"), F.lit(8)).cast("int")).repartition(n, *keys)
        found = salted.join(near.withColumn("salt", F.explode(salts)).repartition(n, *keys), keys)
    # A location is settled in its own row, so its candidates are never sent or sorted.
    possible = found.select("x", "y", F.filter("runs", lambda r: nearest(r) <= reach).alias("runs"))
    bounded = possible.withColumn("bound", F.array_min(F.transform("runs", farthest)))
    measured = bounded.select("x", "y", F.transform(
        F.filter("runs", lambda r: nearest(r) <= F.col("bound") + TOLERANCE),
        lambda r: F.struct(F.array_min(F.transform(r["run"], lambda e: G.edge_distance(e, x, y))).alias("d"), r["district_id"].alias("district_id")),
    ).alias("measured"))
    closest = measured.withColumn("distance", F.array_min("measured.d")).where(F.col("distance") <= reach - TOLERANCE)
    equal = F.filter("measured", lambda m: m["d"] <= F.col("distance") + TOLERANCE)
    return closest.select("x", "y", "distance", F.array_min(F.transform(equal, lambda m: m["district_id"])).alias("district_id"))


def nearest_districts(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """``x, y, weight, district_id, distance``: the district whose edges are nearest to each location.

    The search widens in steps and goes on only for locations that have found nothing; the last
    step reaches from any location to any district.  Distances within ``TOLERANCE`` count as equal,
    and the smallest id wins.  Without a finite location or a district, both are null.
    """
    shared_dir(points.sparkSession)
    runs = edge_runs(polygons).checkpoint()
    finite = G.is_finite(F.col("x")) & G.is_finite(F.col("y"))
    far = points.where(finite).agg(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0]
    extent = polygons.agg(F.max(F.greatest(*[F.abs(c) for c in ("xmin", "ymin", "xmax", "ymax")]))).first()[0]
    left, found = points.where(finite).select("x", "y").distinct().checkpoint(), None
    if far is not None and extent is not None:
        all_of_it = max(3.0 * (far + extent), 1.0)
        reach = min(grid_scheme(polygons).size, all_of_it)
        while True:
            near = nearest_within(left, runs, reach).checkpoint()
            found = near if found is None else found.unionByName(near)
            if reach == all_of_it:
                break
            left = left.join(near, ["x", "y"], "left_anti").checkpoint()
            if left.isEmpty():
                break
            reach = reach * 8 if reach * 8 < extent else all_of_it
    if found is None:
        return points.select("x", "y", "weight", F.lit(None).cast("long").alias("district_id"), F.lit(None).cast("double").alias("distance"))
    distance = F.when(F.col("distance") < TOLERANCE, F.lit(0.0)).otherwise(F.col("distance"))
    return points.join(found, ["x", "y"], "left").select("x", "y", "weight", "district_id", distance.alias("distance"))


# ---------------------------------------------------------------------------
# Summaries over time and space
# ---------------------------------------------------------------------------


def posts_per_day(posts: DataFrame) -> DataFrame:
    """``x, y, day, n``: posts with a position per location and UTC date."""
    usable = posts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return usable.groupBy("x", "y", utc_date(F.col("posted_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def district_coverage(posts: DataFrame, matches: DataFrame) -> DataFrame:
    """``day, n_posts, n_covered, share``: posts per day, and those inside at least one district."""
    covered = matches.select("x", "y").distinct().withColumn("covered", F.lit(1))
    daily = posts_per_day(posts).join(covered, ["x", "y"], "left").groupBy("day").agg(
        F.sum("n").alias("n_posts"), F.sum(F.col("n") * F.coalesce("covered", F.lit(0))).alias("n_covered")
    )
    return daily.select("*", (F.col("n_covered") / F.col("n_posts")).alias("share"))


def district_daily_trend(posts: DataFrame, matches: DataFrame, polygons: DataFrame, days: int = 7) -> DataFrame:
    """``district_id, day, n_posts, usual, deviation, z``: each day against the ``days`` before it.

    Every district has every date from the first to the last post.  A district's first ``days``
    dates have no ``usual``, and a constant week has no ``z``.
    """
    daily = posts_per_day(posts)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    counted = daily.join(matches.select("x", "y", "district_id"), ["x", "y"]).groupBy("district_id", "day").agg(F.sum("n").alias("n"))
    complete = polygons.select("district_id", calendar.alias("day")).join(counted, ["district_id", "day"], "left").select(
        "district_id", "day", F.coalesce("n", F.lit(0)).alias("n_posts")
    )
    before = Window.partitionBy("district_id").orderBy("day").rowsBetween(-days, -1)
    whole = F.count(F.lit(1)).over(before) == days
    return complete.select(
        "*", F.when(whole, F.avg("n_posts").over(before)).alias("usual"),
        F.when(whole, F.stddev_samp("n_posts").over(before)).alias("deviation"),
    ).select("*", F.try_divide(F.col("n_posts") - F.col("usual"), F.col("deviation")).alias("z"))


def district_post_density(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Posts per square kilometre for every valid district (0 posts when none matched)."""
    joined = areas.join(counts, "district_id", "left")
    n = F.coalesce(F.col("n_posts"), F.lit(0)).cast("long")
    km2 = F.col("area") / 1e6
    return joined.select(
        "district_id", n.alias("n_posts"), km2.alias("area_km2"),
        F.when(km2 != 0, n / km2).alias("density"),
    )


def touching_districts(polygons: DataFrame) -> DataFrame:
    """``district_id, neighbour_id`` for districts that share a ring vertex, in both directions.

    Vertices are first reduced to the distinct sets of districts that meet in one, so a
    long common border gives a single pair.
    """
    vertices = polygons.select("district_id", F.explode(F.flatten("rings")).alias("v"))
    meeting = vertices.groupBy("v.x", "v.y").agg(F.array_sort(F.collect_set("district_id")).alias("ids"))
    one = meeting.where(F.size("ids") > 1).select("ids").distinct().select("ids", F.explode("ids").alias("district_id"))
    return one.select("district_id", F.explode("ids").alias("neighbour_id")).where("district_id != neighbour_id").distinct()


def district_hot_spots(density: DataFrame, polygons: DataFrame) -> DataFrame:
    """Getis-Ord statistic of every district: is it busy together with the districts it touches?

    ``density`` is the table of ``district_post_density``; districts under one square metre are
    left out.  Returns ``district_id, n_neighbours, density, z``.  ``z`` is null if all densities
    are equal or if a district touches all others.
    """
    shared_dir(density.sparkSession)
    density = density.where(F.col("area_km2") >= 1e-6).select("district_id", "density").checkpoint()
    n, mean, spread, low, high = density.agg(
        F.count(F.lit(1)), F.avg("density"), F.stddev_pop("density"), F.min("density"), F.max("density")
    ).first()
    around = touching_districts(polygons).join(
        density.select(F.col("district_id").alias("neighbour_id"), F.col("density").alias("near")), "neighbour_id"
    ).join(density.select("district_id"), "district_id", "left_semi").groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("near").alias("near")
    )
    k, total = F.coalesce("n", F.lit(0)) + 1, F.col("density") + F.coalesce("near", F.lit(0.0))
    z = F.lit(None).cast("double")
    if n > 1 and low < high:
        z = F.when(k < n, (total - mean * k) / (spread * F.sqrt((n * k - k * k) / (n - 1))))
    return density.join(around, "district_id", "left").select(
        "district_id", (k - 1).cast("int").alias("n_neighbours"), "density", z.alias("z")
    )


def hot_locations(points: DataFrame, polygons: DataFrame, k: int = 10, strategy: str = DEFAULT_STRATEGY) -> DataFrame:
    """The ``k`` heaviest locations with the ids of the districts containing each."""
    from tessera.operators.ratings import ranked_top

    top = ranked_top(points, k, [F.desc("weight"), F.asc("x"), F.asc("y")])
    inside = candidate_pairs(top, polygons, strategy).where("inside")
    ids = inside.groupBy("x", "y").agg(F.array_sort(F.collect_list("district_id")).alias("district_ids"))
    return top.join(ids, ["x", "y"], "left").select(
        "rank", "x", "y", "weight",
        F.coalesce(F.col("district_ids"), F.array().cast("array<bigint>")).alias("district_ids"),
    )


def hourly_district_counts(posts: DataFrame, matches: DataFrame) -> DataFrame:
    """``district_id, hour_start, n_posts`` per UTC clock hour of posting time.

    Posts are reduced to (location, hour) weights before they meet the
    location-to-district matches, so the busiest venue adds one row per hour.
    """
    usable = posts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    per_hour = usable.groupBy("x", "y", utc_hour_start(F.col("posted_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    located = per_hour.join(matches.select("x", "y", "district_id"), ["x", "y"])
    return located.groupBy("district_id", "hour_start").agg(F.sum("n").cast("long").alias("n_posts"))


def approx_district_locations(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations per district (HyperLogLog++, relative error ``rsd``)."""
    key = F.xxhash64("x", "y")
    return matches.groupBy("district_id").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("n_locations_est")
    )
