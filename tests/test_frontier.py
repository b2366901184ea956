"""Frontiers and positions against brute force on small made-up inputs."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trainscope.operators import frontier, ordering

SUMMARY_SCHEMA = "config_id bigint, experiment string, series string, latency_ms double, fps double, map50_95 double"


def _summary(spark, points):
    rows = [(i, f"run{i}", f"s{i % 3}", lat, fps, m) for i, (lat, fps, m) in enumerate(points)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _dominated(a, b, lower):
    (ca, ma), (cb, mb) = a, b
    no_worse = (cb <= ca if lower else cb >= ca) and mb >= ma
    better = (cb < ca if lower else cb > ca) or mb > ma
    return no_worse and better


def _brute_frontier(points, lower):
    return {i for i, p in points.items() if not any(_dominated(p, q, lower) for q in points.values())}


def _brute_layers(points, lower):
    left, layer, out = dict(points), 1, {}
    while left:
        front = _brute_frontier(left, lower)
        for i in front:
            out[i] = layer
            del left[i]
        layer += 1
    return out


values = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 2.5, 3.0, 10.0]))
point_lists = st.lists(st.tuples(values, values, values), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None)
@given(point_lists)
def test_frontier_equals_brute_force(spark, points):
    summary = _summary(spark, points)
    for cost, col_index, lower in (("latency_ms", 0, True), ("fps", 1, False)):
        eligible = {
            i: (p[col_index], p[2]) for i, p in enumerate(points) if p[col_index] is not None and p[2] is not None
        }
        got = {r["config_id"] for r in frontier.pareto_frontier(summary, cost).collect()}
        assert got == _brute_frontier(eligible, lower)


@settings(max_examples=8, deadline=None)
@given(point_lists)
def test_layers_equal_repeated_peeling(spark, points):
    summary = _summary(spark, points)
    for cost, col_index, lower in (("latency_ms", 0, True), ("fps", 1, False)):
        eligible = {
            i: (p[col_index], p[2]) for i, p in enumerate(points) if p[col_index] is not None and p[2] is not None
        }
        got = {r["config_id"]: r["layer"] for r in frontier.pareto_layers(summary, cost).collect()}
        assert got == _brute_layers(eligible, lower)


@settings(max_examples=4, deadline=None)
@given(point_lists)
def test_layers_swept_in_tiles_equal_repeated_peeling(spark, points):
    # Four points in a row of tiles make many tiles, which hand on their edges.
    summary = _summary(spark, points)
    for cost, col_index, lower in (("latency_ms", 0, True), ("fps", 1, False)):
        eligible = {
            i: (p[col_index], p[2]) for i, p in enumerate(points) if p[col_index] is not None and p[2] is not None
        }
        got = {
            r["config_id"]: r["layer"]
            for r in frontier.pareto_layers(summary, cost, points_per_tile=4).collect()
        }
        assert got == _brute_layers(eligible, lower)


def test_layers_of_a_long_chain_and_a_wide_front(spark):
    # Made-up points: a chain where each run dominates the next, beside a front of ties.
    chain = [(float(i), None, 100.0 - i) for i in range(30)]
    front = [(50.0 + i, None, 60.0 - i) for i in range(10)] + [(50.0, None, 60.0)] * 3
    points = chain + front
    summary = _summary(spark, points)
    eligible = {i: (p[0], p[2]) for i, p in enumerate(points)}
    want = _brute_layers(eligible, True)
    for per_tile in (frontier.POINTS_PER_TILE, 7):
        got = {r["config_id"]: r["layer"] for r in frontier.pareto_layers(summary, points_per_tile=per_tile).collect()}
        assert got == want


def test_position_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, k string, v double")
    got = {r["id"]: r["pos"] for r in ordering.with_position(df, [F.desc("v"), F.asc("id")], "pos").collect()}
    want = {row[0]: n for n, row in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])), start=1)}
    assert got == want


def test_group_position_with_one_hot_group(spark):
    # One group holds most rows, as a long-running run does.
    rows = [(i, "hot" if i % 10 else f"g{i % 7}", i % 13) for i in range(1000)]
    df = spark.createDataFrame(rows, "id bigint, g string, e bigint")
    got = {
        r["id"]: r["n"]
        for r in ordering.with_group_position(df, ["g"], [F.asc("e"), F.asc("id")], "n", 6).collect()
    }
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want.update({r[0]: n for n, r in enumerate(members, start=1)})
    assert got == want


def test_max_before(spark):
    rows = [(float(i), float((i * 37) % 11)) for i in range(60)]
    df = spark.createDataFrame(rows, "c double, m double")
    got = {r["c"]: r["mb"] for r in ordering.with_max_before(df, [F.asc("c")], "m", "mb", 5).collect()}
    running, want = None, {}
    for c, m in sorted(rows):
        want[c] = running
        running = m if running is None else max(running, m)
    assert got == want


def test_negative_top_n_is_an_error(spark):
    from trainscope.operators import ranking

    summary = _summary(spark, [(1.0, 2.0, 0.5)]).withColumn("experiment", F.lit("e"))
    with pytest.raises(ValueError):
        ranking.top_series(summary.withColumn("series", F.lit("s")), -1)


@pytest.mark.parametrize("seed", range(30))
def test_sweep_of_many_tiles_equals_one_tile(seed):
    """Tiles swept one by one, on made-up points with many ties, for grids of several sizes."""
    rng = random.Random(seed)
    spread = rng.choice([6, 40, 1000])
    points = pd.DataFrame(
        {(float(rng.randrange(spread)), float(rng.randrange(spread))) for _ in range(rng.choice([5, 60, 300]))}, columns=["x", "y"]
    )
    if seed % 3 == 0:  # mostly chains, which make many layers
        points["y"] = points["x"] + points["y"] % 3
        points = points.drop_duplicates()
    none = pd.DataFrame({"kind": [], "x": [], "y": [], "layer": []})

    def layers(cuts):
        found, edges = {}, [none.assign(row=[], column=[])]
        row, column = (np.searchsorted(cuts, points[c]) for c in ("y", "x"))
        for diagonal in range(2 * len(cuts) + 1):
            for r in range(max(0, diagonal - len(cuts)), min(diagonal, len(cuts)) + 1):
                handed = pd.concat(edges).astype({"layer": "int64"})
                c = diagonal - r
                out = frontier._sweep((r, c), points[(row == r) & (column == c)], handed[(handed["row"] == r) & (handed["column"] == c)])
                edges.append(out[out["kind"] != frontier.POINT])
                found |= {(x, y): n for x, y, n in out[out["kind"] == frontier.POINT][["x", "y", "layer"]].itertuples(index=False)}
        return found

    eligible = {i: (x, -y) for i, (x, y) in enumerate(points.itertuples(index=False))}
    want = _brute_layers(eligible, True)
    assert layers([]) == {(x, -m): want[i] for i, (x, m) in eligible.items()}
    assert layers(sorted(rng.sample(range(spread), rng.randint(1, 5)))) == layers([])
