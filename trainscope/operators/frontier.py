"""Pareto frontiers of accuracy against cost, and frontier layers.

Row B dominates row A when B's cost is no worse, B's metric is no lower, and one of the
two is strictly better. Lower latency and higher FPS are better. Rows missing either
value (NULL or NaN) are left out; rows at an identical point all stay.

A row is on the frontier exactly when its metric is the best at its cost and beats the
best metric of every strictly better cost. The best metric per distinct cost is an
aggregate; "best of all better costs" is a running maximum over the distinct costs in
cost order, computed per range partition (see ``ordering.with_max_before``) instead of
in one task.

Frontier layers need every row's depth, not only the first frontier; one pass over tiles of
points finds them all (see :func:`pareto_layers`).
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainscope.functions.measures import METRICS
from trainscope.operators.ordering import with_max_before
from trainscope.session import fresh_folder, materialize

# Cost axes and whether a lower value is better.
COSTS = {"latency_ms": True, "fps": False}

FRONTIER_COLUMNS = ("config_id", "experiment", "series", "cost", "metric_value")


def _points(summary: DataFrame, cost: str, metric: str) -> DataFrame:
    if cost not in COSTS:
        raise ValueError(f"cost must be one of {sorted(COSTS)}, got {cost!r}")
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {list(METRICS)}, got {metric!r}")
    present = F.col(cost).isNotNull() & ~F.isnan(cost) & F.col(metric).isNotNull() & ~F.isnan(metric)
    return summary.where(present).select(
        "config_id",
        "experiment",
        "series",
        F.col(cost).alias("cost"),
        F.col(metric).alias("metric_value"),
    )


def frontier_of(points: DataFrame, lower_is_better: bool, num_partitions: int | None = None) -> DataFrame:
    """Rows of ``points`` (cost, metric_value, ...) that no other row dominates."""
    per_cost = points.groupBy("cost").agg(F.max("metric_value").alias("best_here"))
    order = [F.asc("cost")] if lower_is_better else [F.desc("cost")]
    scanned = with_max_before(per_cost, order, "best_here", "best_before", num_partitions)
    winners = scanned.where(
        F.col("best_before").isNull() | (F.col("best_here") > F.col("best_before"))
    ).select("cost", F.col("best_here").alias("metric_value"))
    return points.join(winners, ["cost", "metric_value"], "left_semi")


def pareto_frontier(summary: DataFrame, cost: str = "latency_ms", metric: str = "map50_95") -> DataFrame:
    """Summary rows on the ``metric``-versus-``cost`` frontier, over all runs together."""
    return frontier_of(_points(summary, cost, metric), COSTS[cost]).select(*FRONTIER_COLUMNS)


def frontier_any_cost(summary: DataFrame, metric: str = "map50_95") -> DataFrame:
    """Runs on the latency frontier, the FPS frontier, or both."""
    lat = pareto_frontier(summary, "latency_ms", metric).select(
        "config_id", "experiment", F.lit(True).alias("on_latency")
    )
    fps = pareto_frontier(summary, "fps", metric).select(
        "config_id", "experiment", F.lit(True).alias("on_fps")
    )
    return lat.join(fps, ["config_id", "experiment"], "full").select(
        "config_id",
        "experiment",
        F.coalesce("on_latency", F.lit(False)).alias("on_latency"),
        F.coalesce("on_fps", F.lit(False)).alias("on_fps"),
    )


def series_frontier_share(summary: DataFrame, ranks: DataFrame, metric: str = "map50_95") -> DataFrame:
    """Per series: summary rows, rows on the accuracy-latency frontier, series rank."""
    on = pareto_frontier(summary, "latency_ms", metric).select("config_id", F.lit(1).alias("on"))
    counted = (
        summary.select("series", "config_id")
        .join(on, "config_id", "left")
        .groupBy("series")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count("on").alias("n_on_frontier"),
        )
    )
    return counted.join(ranks.select("series", "rank"), "series").select(
        "series", "n_runs", "n_on_frontier", "rank"
    )


# Distinct points in a row or column of tiles, about; a tile holds no more.
POINTS_PER_TILE = 200_000

# Points of a tile with their layer, and where layers begin for the tile to the right and the one below.
POINT, RIGHT, BELOW = 0, 1, 2
_TILE_SCHEMA = "row long, column long, kind int, x double, y double, layer long"


def _sweep(key: tuple[int, int], points: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """The layer of every point of a tile. Lower ``x`` and ``y`` are better.

    Points are taken by x, then y, so a point is dominated by those taken before it with no larger y. Its
    layer is one more than the deepest layer reached at its y, and it may become the first y where that next
    layer begins (patience sorting). ``edges`` tells the same of all other tiles whose points may dominate:
    from the left, at which y each layer begins; from above, at which x. Layers that begin before the tile
    does are one entry, the deepest, so edges are no longer than the tiles they come from.
    """
    row, column = key
    points = points.sort_values(["x", "y"])
    left = edges[edges["kind"] == RIGHT].sort_values("layer")
    above = edges[edges["kind"] == BELOW].sort_values("layer")
    before = int(left["layer"].min()) if len(left) else 0  # all of these layers begin before the tile
    begins = left["y"].tolist()[1:]  # at which y each layer after those begins
    from_above = list(zip(above["x"].tolist(), above["layer"].tolist()))
    deepest = before + len(begins)
    below = [(-np.inf, deepest)]
    passed = at = 0  # layers after `before` that begin above the tile for the current x
    layers = []

    def take_from_above(x: float) -> None:
        nonlocal passed, at, deepest
        while at < len(from_above) and from_above[at][0] <= x:
            place, layer = from_above[at]
            passed, at = max(passed, layer - before), at + 1
            begins.extend([-np.inf] * (passed - len(begins)))
            if layer > deepest:
                deepest = layer
                below.append((place, layer))

    for x, y in zip(points["x"].tolist(), points["y"].tolist()):
        take_from_above(x)
        reached = bisect_right(begins, y, passed)
        begins[reached : reached + 1] = [y]
        layers.append(before + reached + 1)
        if layers[-1] > deepest:
            deepest = layers[-1]
            below.append((x, deepest))
    take_from_above(np.inf)
    right = [(-np.inf, before + passed), *zip(begins[passed:], range(before + passed + 1, before + len(begins) + 1))]
    return pd.concat(
        [
            pd.DataFrame({"row": row, "column": column, "kind": POINT, "x": points["x"], "y": points["y"], "layer": layers}),
            pd.DataFrame({"row": row, "column": column + 1, "kind": RIGHT, "x": np.nan, "y": [y for y, _ in right], "layer": [n for _, n in right]}),
            pd.DataFrame({"row": row + 1, "column": column, "kind": BELOW, "x": [x for x, _ in below], "y": np.nan, "layer": [n for _, n in below]}),
        ],
        ignore_index=True,
    )


def _range_number(value: str, cuts: list[float]) -> Column:
    """Which of the ranges between the cuts a value lies in."""

    @F.arrow_udf("long")
    def number(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, np.asarray(values), "left"))

    return number(value)


def pareto_layers(
    summary: DataFrame,
    cost: str = "latency_ms",
    metric: str = "map50_95",
    points_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Frontier depth of every eligible run: layer 1 is the frontier, layer k the
    frontier of what remains after removing layers 1 to k-1.

    A row's layer is one more than the deepest layer among the rows that dominate it. Equal points share
    a layer, so distinct (cost, metric) points are swept. Ranges of cost and ranges of metric divide them
    into tiles. A tile waits only for those to its left and above it, so all tiles of one diagonal are swept
    side by side, as groups of one Spark job, and hand on no more than their edges. Each diagonal is written
    to a fresh folder under the shared checkpoint folder: a lost executor costs one diagonal.
    """
    spark = summary.sparkSession
    points = _points(summary, cost, metric).withColumns(
        # Adding zero makes -0.0 and 0.0 one point.
        {"x": (F.col("cost") if COSTS[cost] else -F.col("cost")) + 0.0, "y": 0.0 - F.col("metric_value")}
    )
    distinct = materialize(points.select("x", "y").distinct())
    ranges = max(1, -(-distinct.count() // points_per_tile))
    parts = [i / ranges for i in range(1, ranges)]
    cuts = distinct.approxQuantile(["x", "y"], parts, 0.25 / ranges) if parts else [[], []]
    tile = ["row", "column"]
    tiled = distinct.withColumns({"row": _range_number("y", cuts[1]), "column": _range_number("x", cuts[0])})
    if ranges > 1:
        tiled = materialize(tiled)
    folder = fresh_folder(spark, "pareto-layers")
    edges = spark.createDataFrame([], _TILE_SCHEMA)
    for diagonal in range(2 * ranges - 1):
        swept = (
            tiled.where(F.col("row") + F.col("column") == diagonal)
            .groupBy(*tile)
            .cogroup(edges.groupBy(*tile))
            .applyInPandas(_sweep, _TILE_SCHEMA)
        )
        swept.where((F.col("row") < ranges) & (F.col("column") < ranges)).write.parquet(f"{folder}/diagonal={diagonal}")
        edges = spark.read.schema(_TILE_SCHEMA).parquet(f"{folder}/diagonal={diagonal}").where(F.col("kind") != POINT)
    layered = spark.read.schema(_TILE_SCHEMA).parquet(folder).where(F.col("kind") == POINT)
    return points.join(layered.select("x", "y", "layer"), ["x", "y"]).select(
        "config_id", "experiment", "cost", "metric_value", "layer"
    )
