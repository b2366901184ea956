"""How far runs have come: their status, and what changed since an earlier report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_status(configs: DataFrame, runs: DataFrame, rows: DataFrame, best: DataFrame) -> DataFrame:
    """Every valid config with whether its run finished, stopped early, broke off or never started.

    ``rows`` are the log rows with ``logged_at``; ``best`` has the epoch of each file's best
    checkpoint. Both are reduced to one row per file before they meet the configs."""
    reached = rows.groupBy("file_id").agg(
        F.max("epoch").alias("last_epoch"), F.max("logged_at").alias("last_logged_at")
    )
    files = (
        runs.select("collection_id", "experiment", "file_id", "read_error")
        .join(reached, "file_id", "left")
        .join(best.select("file_id", F.col("epoch").alias("best_epoch")), "file_id", "left")
    )
    status = (
        F.when(F.col("file_id").isNull(), "no_log")
        .when(F.col("read_error").isNotNull(), "unreadable")
        .when(F.col("last_epoch") >= F.col("epochs"), "finished")
        .when(F.col("epochs_past_best") >= F.col("early_stop_epochs"), "stopped_early")
        .otherwise("unfinished")
    )
    return (
        configs.select("config_id", "collection_id", "experiment", "epochs", "early_stop_epochs")
        .join(files, ["collection_id", "experiment"], "left")
        .withColumn("epochs_past_best", F.col("last_epoch") - F.col("best_epoch"))
        .select(
            "config_id", "experiment", status.alias("status"), "epochs", "last_epoch", "epochs_past_best", "last_logged_at"
        )
    )


def progress(now: DataFrame, before: DataFrame) -> DataFrame:
    """The current leaderboard beside an earlier one."""
    earlier = before.select(
        "config_id", F.col("map50_95").alias("prev_map50_95"), F.col("position").alias("prev_position")
    )
    status = (
        F.when(F.col("prev_position").isNull(), "new")
        .when(F.col("map50_95") > F.col("prev_map50_95"), "improved")
        .otherwise("unchanged")
    )
    return now.join(earlier, "config_id", "left").select(
        "config_id",
        "experiment",
        "series",
        status.alias("status"),
        "prev_map50_95",
        "map50_95",
        (F.col("map50_95") - F.col("prev_map50_95")).alias("gain"),
        "prev_position",
        "position",
    )
