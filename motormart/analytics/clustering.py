"""Grouping commodity series by how their prices moved through a year.

This is k-means from several starts, all drawn from and scored on every profile. The draws are hashes of the profiles;
MLlib's depend on how the rows happen to be partitioned, so the same input could give other groups on another cluster.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import DataFrame

from motormart.analytics.values import NO_VEHICLE_FILTER, get_finite_values
from motormart.operators.frames import summarize
from motormart.storage.scratch import materialize

_MONTHS = range(1, 13)
_FEATURE_COLUMNS = [f"move_{month}" for month in _MONTHS]
_NUM_INITS = 12
# A start has settled once a step takes less than this share off its squared distance.
_CONVERGENCE_TOLERANCE = 1e-9

# The centres of each start that is still running.
CentroidsByInit = dict[int, list[list[float]]]


def cluster_trends(
    fact: DataFrame, indicators: DataFrame, year: int, clusters: int = 3
) -> DataFrame:
    """Give a ``cluster_no`` to every commodity series priced in each month of ``year`` and the December before."""
    profiles = materialize(_build_price_profiles(fact, indicators, year))
    assigned = _assign_clusters(
        profiles, {0: _fit_centroids(profiles, clusters)}, clusters
    )
    return assigned.select(
        "indicator_id", "area", "indicator_no", "year_ratio", "cluster_no"
    )


def _build_price_profiles(
    fact: DataFrame, indicators: DataFrame, year: int
) -> DataFrame:
    """Per complete series, the logarithm of each month's price relative to the December before."""
    keys = [
        (year - 1) * 10000 + 1201,
        *(year * 10000 + month * 100 + 1 for month in _MONTHS),
    ]
    prices = get_finite_values(
        fact.where(
            f"{NO_VEHICLE_FILTER} AND obs_value > 0 AND date_key IN {tuple(keys)}"
        ),
        indicators,
        "feed = 'commodity'",
    )
    wide = summarize(
        prices,
        ["indicator_id", "area", "indicator_no"],
        *(
            f"max(obs_value) FILTER (WHERE date_key = {key}) AS price_{month}"
            for month, key in enumerate(keys)
        ),
    )
    return wide.dropna().selectExpr(
        "indicator_id",
        "area",
        "indicator_no",
        "price_12 / price_0 AS year_ratio",
        *(f"ln(price_{month} / price_0) AS move_{month}" for month in _MONTHS),
    )


def _assign_clusters(
    profiles: DataFrame, starts: CentroidsByInit, clusters: int
) -> DataFrame:
    """Each profile once for each ``start``, with its nearest centre and its squared ``distance`` from it."""
    listed = json.dumps(
        [{"start": start, "centres": centres} for start, centres in starts.items()]
    )
    distances = ", ".join(
        " + ".join(
            f"pow({name} - get(centres, {cluster})[{month}], 2)"
            for month, name in enumerate(_FEATURE_COLUMNS)
        )
        for cluster in range(clusters)
    )
    rows = profiles.selectExpr(
        "*",
        f"inline(from_json('{listed}', 'array<struct<start: int, centres: array<array<double>>>>'))",
    )
    return rows.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        "*",
        "array_min(distances) AS distance",
        "INT(array_position(distances, distance)) - 1 AS cluster_no",
    )


def _seed_missing_centroids(
    profiles: DataFrame, starts: CentroidsByInit, clusters: int
) -> CentroidsByInit:
    """Draw the centres that starts lack, each profile with a chance in proportion to its squared distance.

    A start stays short only if every profile is a centre already.
    """
    moves = ", ".join(_FEATURE_COLUMNS)
    luck = f"-ln((pmod(xxhash64(start, size(centres), {moves}), {1 << 52}) + 0.5D) / {1 << 52})"
    while short := {
        start: centres for start, centres in starts.items() if len(centres) < clusters
    }:
        free = _assign_clusters(profiles, short, clusters).where(
            "distance IS DISTINCT FROM 0"
        )
        drawn = summarize(
            free, ["start"], f"max_by(array({moves}), coalesce(distance, 1) / {luck})"
        ).collect()
        if not drawn:
            break
        starts = starts | {start: [*starts[start], centre] for start, centre in drawn}
    return starts


def _fit_centroids(profiles: DataFrame, clusters: int) -> list[list[float]]:
    """Lloyd's steps until every start has settled; one aggregate serves all starts. An emptied cluster is redrawn."""
    running: CentroidsByInit = {start: [] for start in range(_NUM_INITS)}
    costs, settled = dict.fromkeys(running, math.inf), []
    while running:
        running = _seed_missing_centroids(profiles, running, clusters)
        measures = ("sum(distance)", *(f"avg({name})" for name in _FEATURE_COLUMNS))
        groups = summarize(
            _assign_clusters(profiles, running, clusters),
            ["start", "cluster_no"],
            *measures,
        )
        means, before, costs = defaultdict(list), costs, defaultdict(float)
        for start, _, distance, *mean in sorted(groups.collect()):
            means[start].append(mean)
            costs[start] += distance
        done = {
            start
            for start in means
            if costs[start] == 0
            or costs[start] >= before[start] * (1 - _CONVERGENCE_TOLERANCE)
        }
        # Costs are compared to nine digits, so that the order in which they were summed cannot choose the winner.
        settled += [
            (-len(means[start]), float(f"{costs[start]:.8e}"), start, running[start])
            for start in done
        ]
        running = {
            start: centres for start, centres in means.items() if start not in done
        }
    return sorted(min(settled)[-1]) if settled else []
