"""Minimum covariance determinant (MCD) estimation for any number of strata, in pure Spark SQL.

Concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) refit each stratum's mean and covariance
to the fraction of points closest to its centre. Several initial estimates run a few C-steps, and the one
with the lowest determinant continues until convergence. A variance floor keeps the covariance invertible
when most points are identical (Boudt et al., 2020). All strata and initial estimates are updated together,
with one aggregation over all points per step.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.execution import broadcast_if_small
from stargauge.operators.grouping import latest_per_key, top_per_group
from stargauge.sources.storage import materialize

# Maximum number of estimates to broadcast. Each takes a few hundred bytes.
MAX_BROADCAST_STRATA = 100_000

_START_COLUMNS = ("stratum", "start", "centre", "scatter")
_N_RANDOM_STARTS = 9
_TRIAL_STEPS = 2
_BINS_PER_LOG_UNIT = 64
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support_fraction: float = 0.6,
    max_steps: int = 20,
) -> DataFrame:
    """Fit a robust ``centre`` and flattened ``precision`` matrix to the vectors ``x`` of each ``stratum``.

    ``floors`` holds each coordinate's minimum standard deviation, and ``support_fraction`` is the fraction
    of points that must be inliers. One initial estimate uses exact quartiles, so coordinates must lie on a
    grid of bounded size.
    """
    width = len(floors)
    initial_estimates = _init_from_quartiles(points, width).unionByName(
        _init_from_random_subsets(points, width)
    )
    estimates = materialize(_invert_scatter(initial_estimates, floors, 1.0))
    n_estimates = estimates.count()

    def run_c_step(estimates: DataFrame) -> DataFrame:
        moments = _compute_support_moments(
            with_distances(points, estimates, n_estimates, width),
            width,
            support_fraction,
        )
        return materialize(
            _invert_scatter(_compute_scatter(moments, width), floors, support_fraction)
        )

    for _ in range(_TRIAL_STEPS):
        estimates = run_c_step(estimates)
    scored = estimates.withColumn("merit", -F.col("log_det"))
    estimates = latest_per_key(scored, ["stratum"], ["merit", "start"])
    for _ in range(max_steps):
        estimates = run_c_step(estimates)
        if estimates.filter(
            F.col("log_det") < F.col("last_log_det") - _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break

    cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, width)
    inliers = with_distances(points, estimates, n_estimates, width).filter(
        F.col("distance") ** 2 <= cutoff
    )
    reweighted = _compute_scatter(_compute_moments(inliers, ["stratum"], width), width)
    return materialize(_invert_scatter(reweighted, floors, _REWEIGHTING_QUANTILE))


def with_distances(
    points: DataFrame, estimates: DataFrame, n_estimates: int, width: int
) -> DataFrame:
    """Add each point's Mahalanobis ``distance`` under each estimate of its stratum; null if there is none."""
    squared_distance_sql = " + ".join(
        f"precision[{i * width + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}]) * {1 + (i != j)}"
        for i, j in combinations_with_replacement(range(width), 2)
    )
    joined = points.join(
        broadcast_if_small(estimates, n_estimates, MAX_BROADCAST_STRATA),
        "stratum",
        "left",
    )
    return joined.withColumn(
        "distance", F.sqrt(F.abs(F.expr(squared_distance_sql)))
    ).drop("centre", "precision")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half = value / 2
    powers = (dof / 2 + k for k in range(100 + 2 * math.ceil(half)))
    return math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _init_from_quartiles(points: DataFrame, width: int) -> DataFrame:
    quartiles = points.groupBy("stratum").agg(
        *(
            F.expr(f"percentile(x[{i}], array(0.25, 0.5, 0.75)) AS q{i}")
            for i in range(width)
        )
    )
    scatter_exprs = (
        f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0d"
        for i, j in product(range(width), repeat=2)
    )
    centre = _array_expr(f"q{i}[1]" for i in range(width))
    return quartiles.select(
        "stratum", F.lit(0), centre, _array_expr(scatter_exprs)
    ).toDF(*_START_COLUMNS)


def _init_from_random_subsets(points: DataFrame, width: int) -> DataFrame:
    """Build initial estimates from minimal spanning subsets, which are the least likely to hold outliers."""
    sampled = top_per_group(
        points.distinct(),
        ["stratum"],
        [F.xxhash64("x")],
        _N_RANDOM_STARTS * (width + 1),
    )
    subset_id = F.ceil(F.col("rank_no") / (width + 1)).alias("start")
    return _compute_scatter(
        _compute_moments(sampled, ["stratum", subset_id], width), width
    )


def _moment_terms(width: int) -> dict[str, str]:
    products = {
        f"s{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(range(width), 2)
    }
    return {"n": "1d"} | {f"s{i}": f"x[{i}]" for i in range(width)} | products


def _compute_moments(
    points: DataFrame, group_keys: Sequence[Column | str], width: int
) -> DataFrame:
    sums = (
        F.expr(f"sum({term}) AS {name}") for name, term in _moment_terms(width).items()
    )
    return points.groupBy(*group_keys).agg(*sums)


def _compute_support_moments(
    points: DataFrame, width: int, support_fraction: float
) -> DataFrame:
    """Compute the moments of the nearest ``support_fraction`` of each stratum's points.

    Points are pre-aggregated into narrow distance bins, so even the largest stratum sorts only a few
    hundred rows. The bin at the cutoff gets a fractional weight, which also handles ties.
    """
    distance_bin = F.floor(_BINS_PER_LOG_UNIT * F.log1p(F.col("distance") ** 2)).alias(
        "ring"
    )
    group_keys = ["stratum", "start", "last_log_det"]
    window = Window.partitionBy(*group_keys)
    n_preceding = F.sum("n").over(window.orderBy("ring")) - F.col("n")
    n_remaining = F.ceil(support_fraction * F.sum("n").over(window)) - n_preceding
    weight = F.least(n_remaining / F.col("n"), F.lit(1.0))
    bin_moments = _compute_moments(
        points.withColumn("last_log_det", F.col("log_det")),
        [*group_keys, distance_bin],
        width,
    )
    sums = (F.expr(f"sum(part * {name}) AS {name}") for name in _moment_terms(width))
    return (
        bin_moments.withColumn("part", weight)
        .filter("part > 0")
        .groupBy(*group_keys)
        .agg(*sums)
    )


def _compute_scatter(moments: DataFrame, width: int) -> DataFrame:
    pairs = product(range(width), repeat=2)
    scatter = _array_expr(
        f"(s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n" for i, j in pairs
    )
    centre = _array_expr(f"s{i} / n" for i in range(width))
    return moments.withColumns({"centre": centre, "scatter": scatter}).drop(
        *_moment_terms(width)
    )


def _invert_scatter(
    estimates: DataFrame, floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Replace ``scatter``, fitted to the nearest ``support_fraction``, with ``precision`` and ``log_det``.

    The scatter is scaled for consistency with a normal distribution, and the variance floors are added to
    its diagonal. Applying the sweep operator to every pivot then gives the negated inverse, and the
    product of the pivots is the determinant.
    """
    width = len(floors)
    consistency_factor = (
        support_fraction
        / chi_square_cdf(chi_square_quantile(support_fraction, width), width + 2)
        if support_fraction < 1
        else 1.0
    )
    floor_matrix = _array_expr(
        f"{floors[i] ** 2 if i == j else 0}d"
        for i, j in product(range(width), repeat=2)
    )
    covariance = F.zip_with(
        "scatter", floor_matrix, lambda value, floor: value * consistency_factor + floor
    )
    row = f"(cell div {width})"
    column = f"(cell % {width})"
    pivot = f"s.m[k * {width + 1}]"
    sweep_sql = f"""aggregate(sequence(0, {width - 1}), named_struct('m', scatter, 'log_det', 0d), (s, k) ->
        named_struct(
            'm', transform(s.m, (value, cell) -> CASE
                WHEN k = {row} AND k = {column} THEN -1 / value
                WHEN k = {row} OR k = {column} THEN value / {pivot}
                ELSE value - s.m[{row} * {width} + k] * s.m[k * {width} + {column}] / {pivot}
            END),
            'log_det', s.log_det + ln({pivot})))"""
    precision = F.transform("scatter.m", lambda value: -value)
    return (
        estimates.withColumn("scatter", covariance)
        .withColumn("scatter", F.expr(sweep_sql))
        .withColumns({"precision": precision, "log_det": F.col("scatter.log_det")})
        .drop("scatter")
    )


def _array_expr(items: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(items)})")
