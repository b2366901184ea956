"""Best checkpoint of a run log: the one row with the highest mAP50-95.

All reported metrics come from that one row (they are not per-column maxima); among
equal scores the earliest row in the file wins. Copies of a row do not change a
maximum, so no de-duplication is needed here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainscope.functions.measures import METRICS

RANK_METRIC = "map50_95"


def _best_of(metric: str):
    # Rows without a score have a NULL ordering, which max_by skips.
    key = F.when(F.col(metric).isNotNull(), F.struct(F.col(metric), -F.col("row_idx")))
    return F.max_by(F.struct("row_idx", "epoch", *METRICS), key)


def file_stats(rows: DataFrame, metric: str = RANK_METRIC, more: Sequence[Column] = ()) -> DataFrame:
    """One row per file with rows: ``best`` (its best row, NULL without any score) and
    ``peak`` (its highest ``metric``), and ``more`` aggregates. One aggregate serves both the summary and the
    history's ranking; it runs partially before the shuffle on file_id, so a run
    holding a large share of all rows sends one candidate per map task."""
    return rows.groupBy("file_id").agg(_best_of(metric).alias("best"), F.max(metric).alias("peak"), *more)


def best_from_stats(stats: DataFrame) -> DataFrame:
    """file_id, row_idx, epoch and the four metrics of each file's best row."""
    return stats.where(F.col("best").isNotNull()).select("file_id", "best.*")


def keep_best(rows: DataFrame, keys: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Reduce rows (file_id, row_idx, epoch, the four metrics, plus ``keys``) to each
    file's best row. Reducing again over its own output changes nothing, which lets a
    stream of partial results be folded in any grouping."""
    return (
        rows.where(F.col(RANK_METRIC).isNotNull())
        .groupBy(*keys)
        .agg(_best_of(RANK_METRIC).alias("b"))
        .select(*keys, "b.*")
    )


def best_checkpoint(runs: DataFrame, best: DataFrame) -> DataFrame:
    """Best row of every summarisable run log; no config is needed."""
    return runs.where(F.col("summary_ok")).join(best, "file_id").select(
        "file_id",
        "collection_id",
        "experiment",
        "row_idx",
        "epoch",
        *METRICS,
    )


def without_score(runs: DataFrame, best: DataFrame) -> DataFrame:
    """Summarisable run logs without any usable score."""
    return runs.where(F.col("summary_ok")).join(best.select("file_id"), "file_id", "left_anti")


def no_best_epoch(runs: DataFrame, best: DataFrame, rows: DataFrame) -> DataFrame:
    """Summarisable run logs without any usable score, with their distinct row count. Only the rows
    of these files are counted."""
    found = without_score(runs, best)
    counts = distinct_row_counts(rows.join(found.select("file_id"), "file_id", "left_semi"))
    return found.join(counts, "file_id", "left").select(
        "file_id", "path", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def distinct_row_counts(rows: DataFrame) -> DataFrame:
    """file_id, n_rows: distinct log_row_id values per file. The distinct step shuffles
    on (file_id, log_row_id), so a long run is spread over many tasks."""
    return (
        rows.select("file_id", "log_row_id")
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def best_rows_by_metric(rows: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """file_id, metric, row_idx, epoch, value: for each file and each metric, the row
    with the highest non-NULL value, earliest on ties. The metrics are unpivoted in one
    generator step and reduced partially before the shuffle on (file_id, metric)."""
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]
    long = rows.select("file_id", "row_idx", "epoch", F.inline(F.array(*entries)))
    best = F.max_by(F.struct("row_idx", "epoch", "value"), F.struct(F.col("value"), -F.col("row_idx")))
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("file_id", "metric")
        .agg(best.alias("b"))
        .select("file_id", "metric", "b.*")
    )


def best_epoch_by_metric(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """The best row of every summarisable run log under each metric, beside the one
    the summary uses (mAP50-95)."""
    return (
        runs.where(F.col("summary_ok"))
        .select("file_id", "collection_id", "experiment")
        .join(best_rows_by_metric(rows), "file_id")
        .select("file_id", "collection_id", "experiment", "metric", "row_idx", "epoch", "value")
    )
