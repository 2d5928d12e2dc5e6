"""Segments of patients by how much care they use, from k-means (Lloyd, 1982).

Millions of patients share the same few counts, so the clustering runs on the distinct points with
their weights, which MLlib's seeding would ignore. Several attempts advance side by side: each
step is one aggregation over all points that returns a row per attempt and segment.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.models.convergence import warn_unconverged
from wardline.sources.datasets import write_dataset
from wardline.sources.scratch import materialize

SEGMENTS = 5
NUM_RESTARTS = 12
MAX_ITERATIONS = 200
TOLERANCE = 1e-6


def segment_patients(
    usage: DataFrame,
    counts: Sequence[str],
    summary_dir: str,
    segments: int = SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Add ``segment`` by ln(1 + count) of the count columns, and write each segment's mean point and size.

    Segments are numbered from the lightest use up.
    """
    point = F.array(*map(F.log1p, counts)).alias("point")
    usage = materialize(usage)
    points = materialize(
        usage.groupBy(*counts).agg(F.count("*").alias("patients"))
    ).select(point, "patients")
    centres = (
        np.zeros((1, len(counts)))
        if points.isEmpty()
        else _run_kmeans(points, _init_centres(points, segments, seed))
    )
    centres = centres[None, np.argsort(centres.sum(axis=1))]
    means = [
        F.col("mean")[index].alias(f"mean_log_{name}")
        for index, name in enumerate(counts)
    ]
    write_dataset(
        _summarise_clusters(points, centres).select("segment", "patients", *means),
        summary_dir,
    )
    return _with_nearest_centre(usage.select("*", point), centres).select(
        *usage.columns, "segment"
    )


def _with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each point once per ``attempt``, with the nearest ``segment`` of its centres and the squared ``distance``."""
    # Handed over as one value, new centres need no new generated code.
    attempts = F.from_json(
        F.lit(json.dumps(centres.tolist())), "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
    )
    distance = "aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term)"
    nearest = F.expr(
        f"array_min(transform(centres, (centre, number) -> ({distance} AS distance, number AS segment)))"
    )
    tried = points.select("*", F.posexplode(attempts).alias("attempt", "centres"))
    return tried.withColumn("nearest", nearest).select(
        *points.columns, "attempt", "nearest.*"
    )


def _summarise_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    means = [
        F.expr(f"sum(patients * point[{index}]) / sum(patients)")
        for index in range(centres.shape[2])
    ]
    by_segment = _with_nearest_centre(points, centres).groupBy("attempt", "segment")
    return by_segment.agg(
        F.sum("patients").alias("patients"),
        F.array(*means).alias("mean"),
        F.expr("sum(patients * distance) AS cost"),
        F.max(F.struct("distance", "point")).alias("farthest"),
    )


def _init_centres(points: DataFrame, segments: int, seed: int) -> np.ndarray:
    """Weighted k-means++ seeds (Arthur and Vassilvitskii, 2007) for every attempt, drawn from all points.

    The point with the shortest exponential waiting time is a draw in proportion to the rates.
    """
    centres = [[] for _ in range(NUM_RESTARTS)]
    for turn in range(segments):
        uniform = f"(shiftrightunsigned(xxhash64({seed}, {turn}, attempt, point), 11) + 1) / {2.0**53}D"
        waiting = f"-ln({uniform}) / (patients * coalesce(distance, 1))"
        unchosen = _with_nearest_centre(points, np.array(centres)).filter(
            "distance IS NULL OR distance > 0"
        )
        for attempt, point in (
            unchosen.groupBy("attempt")
            .agg(F.expr(f"min_by(point, {waiting})"))
            .collect()
        ):
            centres[attempt].append(point)
    return np.array(centres)


def _run_kmeans(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Move all attempts' centres to their means until those of the best attempt rest, and return these."""
    for _ in range(MAX_ITERATIONS):
        summary = _summarise_clusters(points, centres).collect()
        moved = np.empty_like(centres)
        costs = np.zeros(len(centres))
        # A segment that lost all its points restarts at the worst-served one.
        for row in sorted(summary, key=lambda row: row.farthest):
            moved[row.attempt] = row.farthest.point
        for row in summary:
            moved[row.attempt, row.segment] = row.mean
            costs[row.attempt] += row.cost
        best = costs.argmin()
        if np.abs(moved[best] - centres[best]).max() < TOLERANCE:
            return centres[best]
        centres = moved
    warn_unconverged("The clustering", MAX_ITERATIONS)
    return centres[best]
