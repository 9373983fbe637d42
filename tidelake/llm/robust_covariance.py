"""Per-group minimum covariance determinant (MCD) estimation using DataFrame aggregations.

The estimate is the mean and covariance of the subset of a group whose covariance has the smallest
determinant. It is fitted with the concentration steps of Rousseeuw and Van Driessen, "A Fast
Algorithm for the Minimum Covariance Determinant Estimator" (1999): keep the rows nearest to the
current estimate, then re-estimate. A floor on each variance, as in the regularised MCD of Boudt
et al. (2020), keeps the covariance invertible when most rows share one value.

Each step is one pass over all rows. Moments are pre-aggregated by group and narrow distance bin
before the shuffle, and the nearest bins are then summed. No group is sorted, held in a single task
or collected to the driver, so there is no limit on the number or size of groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.joins import lookup_join, prepare_lookup

DISTANCE_BINS_PER_UNIT = 64

# An estimate has converged once a step lowers its log-determinant by less than this.
# The variance floors bound the log-determinant from below, so convergence is guaranteed.
TOLERANCE = 0.01

_IQR_PER_STDDEV = 1.349


def fit_mcd(
    df: DataFrame, min_stddevs: Sequence[float], support: float, min_rows: int
) -> DataFrame:
    """Fit an MCD `estimate` to the `vector` column of each `group` with at least `min_rows` rows.

    `min_stddevs` holds the minimum standard deviation of each dimension, and `support` is the
    fraction of rows used for an estimate. Each group is initialized from both its mean and its
    median, and the result with the lower determinant is kept. An estimate has the fields `center`,
    `precision` and `log_det`.
    """
    n_dims = len(min_stddevs)
    estimates = _compute_initial_estimates(df, min_stddevs, min_rows).withColumn(
        "is_settled", F.lit(False)
    )
    estimates = prepare_lookup(estimates, max_estimate_row_bytes(n_dims))
    is_first_step = True
    while not (unconverged := estimates.filter(~F.col("is_settled"))).isEmpty():
        updated = _run_concentration_step(
            lookup_join(df, unconverged, ["group"], "inner"), min_stddevs, support
        )
        improvement = F.nanvl(F.col("previous") - F.col("estimate.log_det"), F.lit(0.0))
        has_converged = (F.lit(not is_first_step) & (improvement < TOLERANCE)).alias(
            "is_settled"
        )
        updated = updated.select("group", "start", "estimate", has_converged)
        estimates = (
            estimates.filter("is_settled").unionByName(updated).hint("rebalance")
        )
        estimates = prepare_lookup(estimates, max_estimate_row_bytes(n_dims))
        is_first_step = False
    best_estimate = F.min_by("estimate", F.struct("estimate.log_det", "start"))
    return estimates.groupBy("group").agg(best_estimate.alias("estimate"))


def max_estimate_row_bytes(n_dims: int) -> int:
    """Return an upper bound on the size in bytes of an estimate row with `n_dims` dimensions."""
    return 8 * (n_dims + 4) ** 2


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of a row's `vector` from its `estimate`."""
    deviations = [f"(vector[{i}] - estimate.center[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 if i == j else 2} * estimate.precision[{i}][{j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the ratio of a Gaussian's covariance to that of its central `support` fraction."""
    squared_radius = chi_square_quantile(support, n_dims)
    return support / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (squared_radius / (n_dims + 2)) ** (1 / 3)
    )


def _compute_initial_estimates(
    df: DataFrame, min_stddevs: Sequence[float], min_rows: int
) -> DataFrame:
    """Compute two initial estimates per group: mean and covariance, and median and scaled IQR."""
    moment_sums = [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _build_moment_terms(len(min_stddevs)).items()
    ]
    group_moments = df.groupBy("group").agg(*moment_sums).filter(F.col("n") >= min_rows)

    def iqr_covariance_sql(i: int, j: int) -> str:
        stddev = f"(quartiles[{i}][2] - quartiles[{i}][0]) / {_IQR_PER_STDDEV}"
        return f"pow({stddev}, 2)" if i == j else "0D"

    median_estimate = _build_estimate(
        lambda i: f"quartiles[{i}][1]", iqr_covariance_sql, min_stddevs
    )
    initial_estimates = F.array(
        _estimate_from_moments(min_stddevs, 1.0), median_estimate
    )
    exploded_estimates = F.posexplode(initial_estimates).alias("start", "estimate")
    return group_moments.join(_compute_quartiles(df, min_stddevs), "group").select(
        "group", exploded_estimates
    )


def _compute_quartiles(df: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Approximate `quartiles` per group and dimension, using bin widths of half `min_stddevs`."""
    bin_width = F.lit([min_stddev / 2 for min_stddev in min_stddevs])[F.col("axis")]
    values = df.select("group", F.posexplode("vector").alias("axis", "value"))
    bins = values.groupBy(
        "group", "axis", (F.rint(F.col("value") / bin_width) * bin_width).alias("bin")
    )
    window = Window.partitionBy("group", "axis")
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    quartiles = [
        F.min(F.when(F.col("reached") >= q, F.col("bin"))) for q in (0.25, 0.5, 0.75)
    ]
    cdf_by_axis = bins.count().withColumn("reached", cdf).groupBy("group", "axis")
    quartiles_by_axis = F.map_from_entries(
        F.collect_list(F.struct("axis", "cuts"))
    ).alias("quartiles")
    return (
        cdf_by_axis.agg(F.array(*quartiles).alias("cuts"))
        .groupBy("group")
        .agg(quartiles_by_axis)
    )


def _run_concentration_step(
    df: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Compute the next estimates. The distance bin at the `support` cutoff gets a partial weight."""
    n_dims = len(min_stddevs)
    moments = _build_moment_terms(len(min_stddevs))
    distance_bin = F.floor(
        DISTANCE_BINS_PER_UNIT * F.log(1e-9 + squared_distance(n_dims))
    ).alias("ring")
    bin_moments = df.groupBy("group", "start", distance_bin).agg(
        F.max("estimate.log_det").alias("previous"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )
    window = Window.partitionBy("group", "start")
    preceding_count = F.sum("n").over(window.orderBy("ring")) - F.col("n")
    weight = F.least(
        (support * F.sum("n").over(window) - preceding_count) / F.col("n"), F.lit(1.0)
    )
    support_bins = bin_moments.withColumn("share", weight).filter(F.col("share") > 0)
    support_moments = support_bins.groupBy("group", "start").agg(
        F.max("previous").alias("previous"),
        *(F.expr(f"sum(share * {name}) AS {name}") for name in moments),
    )
    return support_moments.withColumn(
        "estimate",
        _estimate_from_moments(min_stddevs, _consistency_factor(support, n_dims)),
    )


def _build_moment_terms(n_dims: int) -> dict[str, str]:
    """Return the SQL terms to sum for a mean and covariance, keyed by output column name."""
    pairs = combinations_with_replacement(range(n_dims), 2)
    first_moments = {f"sum_{i}": f"vector[{i}]" for i in range(n_dims)}
    return {
        "n": "1D",
        **first_moments,
        **{f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs},
    }


def _estimate_from_moments(min_stddevs: Sequence[float], scale: float) -> Column:
    def covariance_sql(i: int, j: int) -> str:
        return f"{scale}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"

    return _build_estimate(lambda i: f"sum_{i} / n", covariance_sql, min_stddevs)


def _build_estimate(
    center_sql: Callable[[int], str],
    covariance_sql: Callable[[int, int], str],
    min_stddevs: Sequence[float],
) -> Column:
    """Build an estimate from SQL terms, inverting the covariance by Gauss-Jordan elimination."""
    axes = range(len(min_stddevs))

    def build_covariance_row(i: int) -> Column:
        cells = (
            f"{covariance_sql(i, j)} + {min_stddevs[i] ** 2 * (i == j)}D" for j in axes
        )
        return F.expr(f"array({', '.join(cells)})")

    def eliminate_column(state: Column, k: Column) -> Column:
        matrix = state["precision"]
        pivot = matrix[k][k]

        def update_row(row: Column, i: Column) -> Column:
            def update_cell(value: Column, j: Column) -> Column:
                scaled = F.when(j == k, 1.0).otherwise(matrix[k][j]) / pivot
                current = F.when(j == k, 0.0).otherwise(value)
                return F.when(i == k, scaled).otherwise(current - row[k] * scaled)

            return F.transform(row, update_cell)

        return F.struct(
            state["center"].alias("center"),
            F.transform(matrix, update_row).alias("precision"),
            (state["log_det"] + F.log(pivot)).alias("log_det"),
        )

    initial_state = F.struct(
        F.array(*(F.expr(center_sql(i)) for i in axes)).alias("center"),
        F.array(*map(build_covariance_row, axes)).alias("precision"),
        F.lit(0.0).alias("log_det"),
    )
    return F.aggregate(F.lit(list(axes)), initial_state, eliminate_column)
