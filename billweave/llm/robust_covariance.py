"""Minimum-covariance-determinant (MCD) estimation for any number of groups at once, using only Spark SQL.

Based on Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant
estimator" (1999), with deterministic starts and a regularised diagonal (Boudt et al., 2020). A
*concentration step* refits the mean and covariance to the nearest points under the current fit,
which lowers the determinant. Those points are selected with a fine-grained distance histogram instead
of a sort, so each step is a single pre-aggregated pass regardless of group size.

A fit is one row per ``group`` and ``start``: means ``m<i>``, and the covariance after Gaussian
elimination as ``c<i>_<j>``, from which the determinant and Mahalanobis distances follow directly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from billweave.operators.joins import join_skewed
from billweave.sources.scratch import discard, materialize, materialize_counted

_FIT_KEY = ["group", "start"]
_BINS_PER_DOUBLING = 32
# A fit has converged when a step lowers its log-determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.02
# The final reweighting step uses all points inside the ellipsoid covering this fraction of normally distributed data.
_REWEIGHT_QUANTILE = 0.975
# Minimum variances are doubled at this group size, because small samples give unreliable variance estimates.
_SMALL_GROUP_THRESHOLD = 5


def fit_robust_covariance(
    points: DataFrame, min_stddevs: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Fit a robust mean and covariance per ``group`` over the feature columns ``x0``, ``x1`` and so on.

    Searches for the ``support`` fraction of points with the smallest covariance determinant, starting
    from both the sample mean and covariance and the medians. The squares of ``min_stddevs`` are
    added to the variances, so constant features and single-point groups are supported.
    """
    num_features = len(min_stddevs)
    fits = materialize(_initial_moments(points, min_stddevs))
    unconverged = True
    while unconverged:
        previous_fits = fits
        updated_fits = _fit_from_moments(
            _nearest_moments(
                with_mahalanobis_distance(points, fits), num_features, support
            ),
            min_stddevs,
            support,
        )
        fits, unconverged = materialize_counted(
            updated_fits, expr(f"log_det < previous_log_det - {_CONVERGENCE_TOLERANCE}")
        )
        discard(previous_fits)

    ranked_fits = fits.withColumn(
        "rank",
        expr(
            "row_number() OVER (PARTITION BY group ORDER BY round(log_det, 6), start)"
        ),
    )
    best_fits = ranked_fits.filter("rank = 1")
    inliers = with_mahalanobis_distance(points, best_fits).filter(
        col("squared_distance") <= chi_square_quantile(_REWEIGHT_QUANTILE, num_features)
    )
    moments = inliers.groupBy(*_FIT_KEY).agg(
        count("*").alias("points"), *_aggregate_moments("avg", num_features)
    )
    return materialize(_fit_from_moments(moments, min_stddevs, _REWEIGHT_QUANTILE))


def with_mahalanobis_distance(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Join each point to every fit for its group, adding ``start``, ``log_det`` and ``squared_distance``."""
    num_features = sum(name[0] == "m" for name in fits.columns)
    residuals = join_skewed(points, fits, "group", "left").selectExpr(
        "*", *[f"x{i} - m{i} AS r{i}" for i in range(num_features)]
    )
    for k in range(num_features - 1):
        residuals = residuals.withColumns(
            {
                f"r{i}": expr(f"r{i} - c{i}_{k} / c{k}_{k} * r{k}")
                for i in range(k + 1, num_features)
            }
        )
    squared_distance_sql = " + ".join(
        f"r{k} * r{k} / c{k}_{k}" for k in range(num_features)
    )
    return residuals.selectExpr(
        *points.columns,
        "start",
        "log_det",
        f"{squared_distance_sql} AS squared_distance",
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile: the squared distance covering the given fraction of normally distributed data."""
    low, high = 0.0, 200.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(x: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_x = x / 2
    shapes = [degrees_of_freedom / 2 + step for step in range(int(x) + 100)]
    return sum(
        math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
        for shape in shapes
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _moment_expressions(num_features: int) -> dict[str, str]:
    return {f"m{i}": f"x{i}" for i in range(num_features)} | {
        f"c{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(num_features)
    }


def _aggregate_moments(agg_function: str, num_features: int) -> list:
    return [
        expr(f"{agg_function}({term}) AS {name}")
        for name, term in _moment_expressions(num_features).items()
    ]


def _initial_moments(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Build the initial fits: start 0 uses the moments of all points, and start 1 uses the medians as a single point."""
    num_features = len(min_stddevs)
    # Round to limit the number of distinct values each median aggregate must buffer.
    medians = [
        expr(f"median(rint(x{i} * 256) / 256) AS x{i}") for i in range(num_features)
    ]
    group_stats = points.groupBy("group").agg(
        count("*").alias("points"), *_aggregate_moments("avg", num_features), *medians
    )
    moments = group_stats.selectExpr("*", "explode(array(0, 1)) AS start").selectExpr(
        *_FIT_KEY,
        "points",
        *[
            f"if(start = 0, {name}, {term}) AS {name}"
            for name, term in _moment_expressions(num_features).items()
        ],
    )
    return _fit_from_moments(moments, min_stddevs, 1.0).withColumn(
        "log_det", lit(math.inf)
    )


def _nearest_moments(
    scored_points: DataFrame, num_features: int, support: float
) -> DataFrame:
    """Compute moments over the nearest ``support`` fraction of points per fit. The boundary bin gets a fractional weight."""
    distance_bin = expr(
        f"floor({_BINS_PER_DOUBLING} * log2(squared_distance + 0.001)) AS bin"
    )
    bins = scored_points.groupBy(*_FIT_KEY, "log_det", distance_bin).agg(
        count("*").alias("size"), *_aggregate_moments("sum", num_features)
    )
    cumulative_bins = bins.selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY group, start) AS points",
        "sum(size) OVER (PARTITION BY group, start ORDER BY bin) - size AS nearer",
    )
    weighted_bins = cumulative_bins.selectExpr(
        "*", f"least((ceil({support}D * points) - nearer) / size, 1) AS part"
    ).filter("part > 0")
    means = [
        expr(f"sum(part * {name}) / sum(part * size) AS {name}")
        for name in _moment_expressions(num_features)
    ]
    return weighted_bins.groupBy(
        *_FIT_KEY, "points", col("log_det").alias("previous_log_det")
    ).agg(*means)


def _fit_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Build fits from the raw moments of each group's nearest ``support`` fraction, correcting for the truncated tails."""
    num_features = len(min_stddevs)
    consistency_factor = (
        1.0
        if support == 1
        else support
        / _chi_square_cdf(chi_square_quantile(support, num_features), num_features + 2)
    )
    covariances = {
        f"c{i}_{j}": f"(c{i}_{j} - m{i} * m{j}) * {consistency_factor}D"
        for i, j in _lower_triangle_indices(num_features)
    }
    for i, stddev in enumerate(min_stddevs):
        covariances[
            f"c{i}_{i}"
        ] += f" + {stddev**2}D * (1 + {_SMALL_GROUP_THRESHOLD} / points)"
    fits = moments.withColumns(
        {name: expr(formula) for name, formula in covariances.items()}
    )
    for k in range(num_features - 1):
        schur_complement = {
            f"c{i}_{j}": expr(f"c{i}_{j} - c{i}_{k} * c{j}_{k} / c{k}_{k}")
            for i, j in _lower_triangle_indices(num_features)
            if j > k
        }
        fits = fits.withColumns(schur_complement)
    return fits.withColumn(
        "log_det", expr(" + ".join(f"ln(c{k}_{k})" for k in range(num_features)))
    )
