"""Exact geospatial nearest-neighbour join that scales near linearly, even in dense areas.

A cheap first pass gives each site a search radius (``reach``), an upper bound on the distance to its
match. Sites are indexed in 3D grids at several resolutions, and each site searches the few cells
within its radius, at the level whose cell size is comparable to that radius. Sites in dense areas
therefore search small cells, and sites in sparse areas search large ones.

Most cells are scanned in full. A dense cell is instead summarised by a bounding box and a
representative site for each subcell. A site searches a subcell in the next iteration only if the
bounding box could contain a better match than its current best.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    radians,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from billweave.functions.geo import (
    EARTH_RADIUS_M,
    chord_to_arc_metres,
    great_circle_metres,
    to_cartesian,
    z_order,
)
from billweave.operators.joins import join_skewed, union_all
from billweave.sources.scratch import discard, materialize, materialize_counted

SITE_KEY = ["owner", "lat", "lon"]
AXES = ("x", "y", "z")

# A cell is dense if a full scan would take more than this many comparisons per site involved.
COMPARISONS_PER_SITE = 128
# A cell's side length in metres is this value raised to the power of the grid level.
SUBCELLS_PER_SIDE = 4
# Millimetre cells are scanned in full regardless of density, which guarantees termination.
FINEST_LEVEL = -5
# Offsets along the Z-order curve of the sites used to estimate the search radius.
NEIGHBOUR_OFFSETS = (-3, -2, -1, 1, 2, 3)
# Keeps a lower bound below the true distance despite floating-point error.
BOUND_TOLERANCE_M = 1e-6


def find_nearest_other_owner(
    sites: DataFrame, radius_m: int, crowd: int = COMPARISONS_PER_SITE
) -> DataFrame:
    """Find the nearest site of a different owner for each distinct ``owner``, ``lat`` and ``lon``.

    Adds ``other_owner``, ``other_lat``, ``other_lon`` and ``distance_m``, which are null if there is no
    match within the radius. Distances are whole metres; ties go to the smallest owner, lat and lon.
    """
    points = _with_search_radius(sites.select(*SITE_KEY).distinct(), radius_m)
    points = materialize(points.withColumns(to_cartesian(EARTH_RADIUS_M)))
    levels = explode(sequence(_grid_level(lit(0)), _grid_level(lit(radius_m))))
    targets = points.withColumn("level", levels).select(
        *SITE_KEY, *AXES, _grid_cell(col("level")).alias("cube")
    )
    queries = _explode_search_cells(points)
    best_matches = None
    while True:
        targets, dense_count = materialize_counted(
            _filter_to_searched_cells(targets, queries, crowd), col("crowded")
        )
        sparse_targets = targets.filter("NOT crowded").select(
            "cube", struct(*SITE_KEY).alias("other")
        )
        sparse_candidates = join_skewed(queries, sparse_targets, "cube")
        if not dense_count:
            best_matches = _select_best_matches(sparse_candidates, best_matches)
            break

        dense_targets = targets.filter("crowded").withColumn(
            "sub_cube", _grid_cell(col("cube.level") - 1)
        )
        summaries = materialize(_summarise_subcells(dense_targets))
        representative = when(
            col("first.owner") != col("owner"), col("first")
        ).otherwise(col("second"))
        subcell_candidates = join_skewed(queries, summaries, "cube").withColumn(
            "other", representative
        )
        stale_tables = (queries, summaries, best_matches)
        best_matches = materialize(
            _select_best_matches(
                union_all([sparse_candidates, subcell_candidates]), best_matches
            )
        )
        queries, pending_count = materialize_counted(
            _prune_subcells(subcell_candidates, best_matches)
        )
        discard(*stale_tables)
        if not pending_count:
            break
        targets = dense_targets.select(*SITE_KEY, *AXES, col("sub_cube").alias("cube"))
    return points.join(best_matches, SITE_KEY, "left").select(
        *SITE_KEY,
        *[col(f"match.other.{name}").alias(f"other_{name}") for name in SITE_KEY],
        "match.distance_m",
    )


def _with_search_radius(sites: DataFrame, radius_m: int) -> DataFrame:
    """Add ``reach``: the distance to a nearby site of another owner, capped at ``radius_m``.

    A loose estimate affects only performance, so candidates are taken from the same partition.
    """
    partitioned = sites.withColumn("place", z_order()).repartitionByRange(
        "place", "owner"
    )
    z_window = Window.partitionBy("stretch").orderBy("place", "owner")
    site = struct(*SITE_KEY)
    prev_site = col("before")
    # The site preceding a run of same-owner sites always belongs to a different owner.
    site_before_run = last(
        when(prev_site["owner"] != col("owner"), prev_site), ignorenulls=True
    ).over(z_window)
    candidates = array(
        site_before_run,
        *[lead(site, offset).over(z_window) for offset in NEIGHBOUR_OFFSETS],
    )
    distances = transform(
        "guesses", lambda x: when(x["owner"] != col("owner"), _distance_to_site(x))
    )
    return (
        partitioned.withColumn("stretch", spark_partition_id())
        .withColumn("before", lag(site).over(z_window))
        .withColumn("guesses", candidates)
        .select(
            *SITE_KEY, least(lit(radius_m), ceil(array_min(distances))).alias("reach")
        )
    )


def _grid_level(radius_m: Column) -> Column:
    """Return the finest grid level whose cell size is at least twice a radius given in whole metres."""
    return ceil(log(float(SUBCELLS_PER_SIDE), 2 * (radius_m + 1)))


def _grid_index(position: Column, level: Column) -> Column:
    return floor(position / F.pow(SUBCELLS_PER_SIDE, level))


def _grid_cell(level: Column) -> Column:
    return struct(
        level.alias("level"),
        *[_grid_index(col(axis), level).alias(axis) for axis in AXES],
    )


def _explode_search_cells(points: DataFrame) -> DataFrame:
    """Return one row per site and cell (``cube``) within its search radius: one or two cells per axis."""
    level, margin = col("level"), col("reach") + 1
    points = points.withColumn("level", _grid_level(col("reach")))
    for axis in AXES:
        indices = sequence(
            _grid_index(col(axis) - margin, level),
            _grid_index(col(axis) + margin, level),
        )
        points = points.withColumn(f"cube_{axis}", explode(indices))
    cell = struct("level", *[col(f"cube_{axis}").alias(axis) for axis in AXES])
    return points.select(*SITE_KEY, *AXES, "reach", cell.alias("cube"))


def _filter_to_searched_cells(
    targets: DataFrame, queries: DataFrame, crowd: int
) -> DataFrame:
    """Keep the targets in cells that at least one site searches, and flag dense cells as ``crowded``."""
    n_targets = col("shown").cast("double")
    n_queries = col("searching")
    is_dense = (n_targets * n_queries > crowd * (n_targets + n_queries)) & (
        col("cube.level") > FINEST_LEVEL
    )
    cell_counts = (
        union_all([targets.select("cube", "lat"), queries.select("cube", "reach")])
        .groupBy("cube")
        .agg(count("lat").alias("shown"), count("reach").alias("searching"))
        .filter((n_targets > 0) & (n_queries > 0))
    )
    return join_skewed(
        targets, cell_counts.select("cube", is_dense.alias("crowded")), "cube"
    )


def _summarise_subcells(dense_targets: DataFrame) -> DataFrame:
    """Compute each subcell's bounding box, ``first`` site, and first site of another owner (``second``)."""
    sites = dense_targets.withColumn("site", struct(*SITE_KEY))
    first_sites = sites.groupBy("sub_cube").agg(F.min("site").alias("first"))
    return (
        join_skewed(sites, first_sites, "sub_cube")
        .groupBy("cube", "sub_cube")
        .agg(
            F.min("site").alias("first"),
            F.min(when(col("owner") != col("first.owner"), col("site"))).alias(
                "second"
            ),
            *[F.min(axis).alias(f"min_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"max_{axis}") for axis in AXES],
        )
    )


def _select_best_matches(
    candidates: DataFrame, previous_best: DataFrame | None
) -> DataFrame:
    """Select each site's best ``match`` from the new candidates and its previous best."""
    # Prefilter on latitude difference, which rules out most sites and is far cheaper than the full distance.
    lat_distance_m = F.abs(radians(col("other.lat") - col("lat"))) * EARTH_RADIUS_M
    matches = (
        candidates.filter(
            (lat_distance_m <= col("reach") + 1) & (col("other.owner") != col("owner"))
        )
        .withColumn("match", _match_struct(_distance_to_site(col("other"))))
        .filter(col("match.distance_m") <= col("reach"))
        .select(*SITE_KEY, "match")
    )
    if previous_best is not None:
        matches = matches.unionByName(previous_best)
    return matches.groupBy(*SITE_KEY).agg(F.min("match").alias("match"))


def _prune_subcells(
    subcell_candidates: DataFrame, best_matches: DataFrame
) -> DataFrame:
    """Return the next iteration's queries: subcells whose lower bound beats the site's current best match."""
    gaps = [
        greatest(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}"), lit(0.0))
        for a in AXES
    ]
    lower_bound = _match_struct(
        chord_to_arc_metres(sqrt(sum(gap * gap for gap in gaps))) - BOUND_TOLERANCE_M
    )
    within_radius = (
        subcell_candidates.filter(col("other").isNotNull())
        .select(
            *SITE_KEY,
            *AXES,
            "reach",
            col("sub_cube").alias("cube"),
            lower_bound.alias("hope"),
        )
        .filter(col("hope.distance_m") <= col("reach"))
    )
    return (
        within_radius.join(best_matches, SITE_KEY, "left")
        .filter(col("match").isNull() | (col("hope") < col("match")))
        .select(
            *SITE_KEY, *AXES, least("reach", "match.distance_m").alias("reach"), "cube"
        )
    )


def _distance_to_site(site: Column) -> Column:
    return great_circle_metres(col("lat"), col("lon"), site["lat"], site["lon"])


def _match_struct(distance_m: Column) -> Column:
    """Build a struct of the rounded distance and the other site, so that better matches sort first."""
    return struct(floor(distance_m + 0.5).alias("distance_m"), "other")
