"""Leaderboards of runs and series, top-N filters and model-size ordering.

A series is scored by its best run. ``top_n`` counts runs for curves but series for the
trade-off results, so those can return more than N rows; None or 0 keeps everything and
a negative N is an error. Ties are broken by key ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainscope.operators.ordering import with_group_position, with_position

# Key lists of at most this many rows are broadcast to filter by; a top-N key list has
# at most N rows, which bounds its size. Larger lists are left to the planner.
BROADCAST_KEYS_MAX = 100_000


def check_top_n(top_n: int | None) -> None:
    if top_n is not None and top_n < 0:
        raise ValueError(f"top_n must be None or >= 0, got {top_n}")


def limit_keys(keys: DataFrame, top_n: int | None) -> DataFrame:
    """Mark a top-N key list for broadcast when N bounds it below BROADCAST_KEYS_MAX."""
    if top_n and top_n <= BROADCAST_KEYS_MAX:
        return F.broadcast(keys)
    return keys


def series_peaks(summary: DataFrame) -> DataFrame:
    """series, peak, n_runs, best_experiment: the best run's mAP50-95, the number of
    summary rows and the run holding the peak (ties to the smaller name, then config)."""
    holder = F.min_by(
        F.col("experiment"),
        F.struct(-F.col("map50_95"), F.col("experiment"), F.col("config_id")),
    )
    return summary.groupBy("series").agg(
        F.max("map50_95").alias("peak"),
        F.count(F.lit(1)).alias("n_runs"),
        holder.alias("best_experiment"),
    )


def _series_order():
    return [F.desc_nulls_last("peak"), F.asc("series")]


def series_rank(summary: DataFrame) -> DataFrame:
    """Every series with its peak and rank (1 = best, no shared places)."""
    peaks = series_peaks(summary).select("series", "peak")
    return with_position(peaks, _series_order(), "rank")


def top_series(summary: DataFrame, top_n: int | None = 10) -> DataFrame:
    """The first top_n rows of the series ranking (all of them for None or 0)."""
    check_top_n(top_n)
    if not top_n:
        return series_rank(summary)
    peaks = series_peaks(summary).select("series", "peak")
    kept = peaks.orderBy(*_series_order()).limit(top_n)
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*_series_order())).cast("long"))


def keep_top_series(summary: DataFrame, top_n: int | None) -> DataFrame:
    """Every summary row of the top_n series (all rows for None or 0)."""
    check_top_n(top_n)
    if not top_n:
        return summary
    keys = limit_keys(top_series(summary, top_n).select("series"), top_n)
    return summary.join(keys, "series", "left_semi")


def top_series_summary(summary: DataFrame, top_n: int | None = 10) -> DataFrame:
    """Summary rows of the top_n series, unchanged, with the series' rank."""
    check_top_n(top_n)
    ranks = top_series(summary, top_n).select("series", F.col("rank").alias("series_rank"))
    if top_n:
        ranks = limit_keys(ranks, top_n)
    return summary.join(ranks, "series").select(*summary.columns, "series_rank")


def leaderboard(summary: DataFrame) -> DataFrame:
    """All summary rows, numbered by mAP50-95 descending, then name and config."""
    order = [F.desc_nulls_last("map50_95"), F.asc("experiment"), F.asc("config_id")]
    return with_position(
        summary.select(
            "config_id", "experiment", "series", "model_size", "map50_95", "latency_ms", "format"
        ),
        order,
        "position",
    )


def size_progression(summary: DataFrame) -> DataFrame:
    """Runs of each series numbered n to x, unranked sizes last, then name, config."""
    return with_group_position(
        summary.select("series", "config_id", "experiment", "model_size", "size_order", "map50_95", "latency_ms"),
        ["series"],
        [F.asc("size_order"), F.asc("experiment"), F.asc("config_id")],
        "size_position",
    )


def series_size_scaling(summary: DataFrame) -> DataFrame:
    """Change in mAP50-95 and latency from each run to the previous one in its series'
    size order; the previous row is found by an equi-join on its position."""
    steps = size_progression(summary)
    prev = steps.select(
        F.col("series").alias("p_series"),
        (F.col("size_position") + 1).alias("p_next"),
        F.col("experiment").alias("prev_experiment"),
        F.col("map50_95").alias("p_map"),
        F.col("latency_ms").alias("p_latency"),
    )
    joined = steps.join(
        prev,
        (steps["series"] == prev["p_series"]) & (steps["size_position"] == prev["p_next"]),
        "left",
    )
    return joined.select(
        "series",
        "config_id",
        "size_position",
        "prev_experiment",
        (F.col("map50_95") - F.col("p_map")).alias("delta_map50_95"),
        (F.col("latency_ms") - F.col("p_latency")).alias("delta_latency_ms"),
    )


def series_members(summary: DataFrame) -> DataFrame:
    """Run names and sizes of each series, in size order (one array per series)."""
    members = F.sort_array(
        F.collect_list(F.struct("size_order", "experiment", "config_id", "model_size"))
    )
    return (
        summary.groupBy("series")
        .agg(members.alias("m"))
        .select(
            "series",
            F.transform("m", lambda x: x["experiment"]).alias("experiments"),
            F.transform("m", lambda x: x["model_size"]).alias("sizes"),
        )
    )


def collection_leaderboard(summary: DataFrame) -> DataFrame:
    """The best run of each collection (ties to the smaller name, then config)."""
    best = F.min_by(
        F.struct("config_id", "experiment", "series", "map50_95", "epoch", "latency_ms"),
        F.struct(-F.col("map50_95"), F.col("experiment"), F.col("config_id")),
    )
    return summary.groupBy("collection_id").agg(best.alias("b")).select("collection_id", "b.*")
