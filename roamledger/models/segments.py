"""Cluster network pairs into segments by service mix."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, xxhash64

from roamledger.domain import LINE_PAIR_COLUMNS, SERVICES
from roamledger.operators.lines import HAS_PAIR
from roamledger.operators.repeats import count_packed, pack_ids
from roamledger.scaling import dealt_out
from roamledger.session import checkpointed

SHARE_COLUMNS = tuple(f"{service}_share" for service in SERVICES)

# Initialize from the best of several runs on a sample of pairs, since one run can converge to a poor local optimum.
_NUM_INITS = 20
_SAMPLE_PAIRS = 5_000

_MAX_ITERATIONS = 100

# Centroids are rounded so that floating-point summation order across tasks cannot change the result.
_DECIMALS = 9


def compute_service_mix(lines: DataFrame, min_lines: int) -> DataFrame:
    """Compute each service's share of a pair's priced-service lines, for pairs with at least ``min_lines`` of them."""
    priced_lines = lines.filter(HAS_PAIR).filter(col("service_type").isin(*SERVICES))
    shares = (
        (
            expr(f"sum(IF(service_type = '{service}', bit_count(id_bits), 0))")
            / count_packed()
        ).alias(share_col)
        for service, share_col in zip(SERVICES, SHARE_COLUMNS)
    )
    return (
        pack_ids(priced_lines, "line_id", [*LINE_PAIR_COLUMNS, "service_type"])
        .groupBy(*LINE_PAIR_COLUMNS)
        .agg(count_packed().alias("line_count"), *shares)
        .filter(col("line_count") >= min_lines)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _init_centroids(sample: np.ndarray, num_segments: int, seed: int) -> np.ndarray:
    """Fit ``num_segments`` centroids to a sample with k-means++, or fewer if it has too few distinct points."""
    rng = np.random.default_rng(seed)
    centroids = rng.choice(sample, 1)
    while (
        len(centroids) < num_segments
        and (sq_distances := _squared_distances(sample, centroids).min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=sq_distances / sq_distances.sum())]
        )
    for _ in range(_MAX_ITERATIONS):
        assignments = _squared_distances(sample, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                sample[assignments == segment].mean(axis=0)
                for segment in np.unique(assignments)
            ]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def _nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({share_col} - {coord!r}D, 2)"
            for share_col, coord in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    distances_sql = f"array({', '.join(distance_exprs)})"
    return expr(f"INT(array_position({distances_sql}, array_min({distances_sql}))) - 1")


def _sort_centroids(centroids: np.ndarray) -> list[tuple[float, ...]]:
    return sorted(map(tuple, centroids.round(_DECIMALS).tolist()))


def segment_pairs(service_mix: DataFrame, num_segments: int) -> DataFrame:
    """Assign each pair a ``segment`` using k-means. Segments are numbered in sorted centroid order.

    Centroids are initialized from a hash sample of pairs, so they do not depend on partitioning. They are then
    refined on the full dataset until convergence.
    """
    points = checkpointed(dealt_out(service_mix, *LINE_PAIR_COLUMNS))
    sample = np.array(
        points.orderBy(xxhash64(*LINE_PAIR_COLUMNS))
        .select(*SHARE_COLUMNS)
        .take(_SAMPLE_PAIRS)
    )
    if not len(sample):
        return points.withColumn("segment", lit(0))
    if len(np.unique(sample, axis=0)) < num_segments:
        sample = np.array(
            points.select(*SHARE_COLUMNS)
            .distinct()
            .orderBy(xxhash64(*SHARE_COLUMNS))
            .take(_SAMPLE_PAIRS)
        )
    candidates = (
        _init_centroids(sample, num_segments, seed) for seed in range(_NUM_INITS)
    )
    centroids = _sort_centroids(
        min(
            candidates,
            key=lambda candidate: _squared_distances(sample, candidate)
            .min(axis=1)
            .sum(),
        )
    )
    for _ in range(_MAX_ITERATIONS):
        means = segment_centres(
            points.withColumn("segment", _nearest_centroid(centroids))
        ).select(*SHARE_COLUMNS)
        centroids, previous_centroids = (
            _sort_centroids(np.array(means.take(num_segments))),
            centroids,
        )
        if centroids == previous_centroids:
            break
    return points.withColumn("segment", _nearest_centroid(centroids))


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the pair count and mean service mix of each segment."""
    means = (avg(name).alias(name) for name in SHARE_COLUMNS)
    return segmented.groupBy("segment").agg(count("*").alias("pair_count"), *means)
