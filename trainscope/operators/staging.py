"""First-level relations every result starts from: valid configs, run logs, log rows.

A valid config parsed as a mapping and names its run. A run log is the file at exactly
``<train_dir>/<name>/results.csv`` of its collection; it is summarisable when it was read
without error and its trimmed header holds epoch and the four metrics, and it also has
a history when the header holds the four losses too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainscope.functions import measures, naming, paths


def valid_configs(run_configs: DataFrame) -> DataFrame:
    """Configs that parsed and carry a non-empty name; ``experiment`` is that name."""
    return run_configs.where(
        F.col("parse_error").isNull()
        & F.col("experiment_name").isNotNull()
        & (F.col("experiment_name") != "")
    ).withColumn("experiment", F.col("experiment_name"))


def accepted_configs(run_configs: DataFrame) -> DataFrame:
    """Valid configs with defaults for absent keys (the stored, typed config table)."""
    freeze = F.col("freeze_layers")
    return valid_configs(run_configs).select(
        "config_id",
        "collection_id",
        "experiment",
        F.coalesce("model_version", F.lit("Unknown")).alias("model_version"),
        naming.size_label("model_size").alias("model_size"),
        F.coalesce("pretrained", F.lit(False)).alias("pretrained"),
        F.when(freeze != "", freeze).alias("freeze_layers"),
        F.coalesce("rect_mode", F.lit(False)).alias("rect_mode"),
    )


def rejected_configs(run_configs: DataFrame) -> DataFrame:
    """Configs that are not valid, with the reason: bad_config or missing_name."""
    reason = F.when(F.col("parse_error").isNotNull(), F.lit("bad_config")).when(
        F.col("experiment_name").isNull() | (F.col("experiment_name") == ""),
        F.lit("missing_name"),
    )
    return run_configs.select(
        "config_id",
        "collection_id",
        "config_path",
        F.col("experiment_name").alias("experiment"),
        reason.alias("reason"),
        "parse_error",
    ).where(F.col("reason").isNotNull())


def config_keys(run_configs: DataFrame) -> DataFrame:
    """Valid configs with the keys results are grouped and shown by: series and its
    parts, label, size and size rank."""
    return valid_configs(run_configs).select(
        "config_id",
        "collection_id",
        "config_path",
        "experiment",
        naming.size_label("model_size").alias("model_size"),
        naming.size_order("model_size").alias("size_order"),
        naming.capitalize_version("model_version").alias("version"),
        naming.training_variant("pretrained", "freeze_layers").alias("variant"),
        naming.name_descriptor("experiment").alias("descriptor"),
        naming.series_name(
            "model_version", "pretrained", "freeze_layers", "rect_mode", "experiment"
        ).alias("series"),
        naming.experiment_label("experiment").alias("label"),
        "early_stop_epochs",
    )


def log_file_runs(log_files: DataFrame, collections: DataFrame) -> DataFrame:
    """Every log file with its run name (NULL unless it sits at a run path) and the
    header checks. The collections table is one row per experiment folder, so the
    planner broadcasts it."""
    trimmed = paths.trimmed_header("header")
    return (
        log_files.join(collections.select("collection_id", "train_dir"), "collection_id")
        .select(
            "file_id",
            "collection_id",
            "path",
            "header",
            "read_error",
            paths.run_name("path", "train_dir").alias("experiment"),
            trimmed.alias("trimmed_header"),
        )
        .withColumn("is_run_log", F.col("experiment").isNotNull())
        .withColumn(
            "summary_ok",
            F.col("read_error").isNull() & paths.has_all(F.col("trimmed_header"), paths.SUMMARY_HEADERS),
        )
        .withColumn(
            "history_ok",
            F.col("summary_ok") & paths.has_all(F.col("trimmed_header"), paths.HISTORY_HEADERS),
        )
    )


def run_logs(log_files: DataFrame, collections: DataFrame) -> DataFrame:
    """Log files at a run path, one per (collection, run name)."""
    return log_file_runs(log_files, collections).where(F.col("is_run_log"))


def log_rows(epoch_logs: DataFrame) -> DataFrame:
    """Log rows with NaN read as NULL. Copies of a row are kept: callers that count or
    list rows use :func:`distinct_log_rows`; maxima do not need it."""
    return epoch_logs.select(
        "log_row_id",
        "file_id",
        "row_idx",
        "epoch",
        *[measures.nan_to_null(m).alias(m) for m in measures.MEASURES],
    )


def distinct_log_rows(epoch_logs: DataFrame) -> DataFrame:
    """One row per log_row_id. Copies are identical, so any one is kept; the shuffle is
    on log_row_id, which spreads even the longest run evenly over tasks."""
    return log_rows(epoch_logs).dropDuplicates(["log_row_id"])


def config_log_pairs(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid configs matched to their run log by collection and exact name; a name held
    by two configs matches the file twice."""
    return configs.join(
        runs.select(
            "collection_id", "experiment", "file_id", "path", "read_error", "summary_ok", "history_ok"
        ),
        ["collection_id", "experiment"],
    )
