"""Training history and its long-form curves.

The history holds one row per distinct log row of every valid config whose log has all
history columns, with floored error rates. Curves unpivot it into one row per measure,
in one generator step, after the top-N filter so the 12-fold growth only applies to
kept runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainscope.functions.measures import (
    ERRORS,
    LOG_VIEWS,
    LOSSES,
    METRICS,
    VIEWS,
    floored_error,
    log10_positive,
    nan_to_null,
)
from trainscope.operators.ordering import with_position
from trainscope.operators.ranking import check_top_n, limit_keys
from trainscope.session import in_small_parts

HISTORY_COLUMNS = (
    "collection_id",
    "config_id",
    "row_idx",
    "experiment",
    "label",
    "epoch",
    *METRICS,
    *ERRORS,
    *LOSSES,
)

CURVE_COLUMNS = (
    "config_id",
    "experiment",
    "label",
    "row_idx",
    "epoch",
    "view",
    "metric",
    "value",
    "log10_value",
)


# Epochs, or rows, of a run that are put in order or joined together; a long run has many such ranges.
RANGE = 4096


def with_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Log rows beside what ``runs`` holds about their file. Rows are dealt by range of a log, so a task gets a
    bounded number of them, also of a run that holds most rows."""
    ranged = rows.withColumn("range", F.coalesce(F.floor(F.col("row_idx") / RANGE), F.lit(-1)))
    ranges = ranged.select("file_id", "range").distinct()
    dealt = in_small_parts(ranged, rows.count(), "file_id", "range")
    return dealt.join(runs.join(ranges, "file_id"), ["file_id", "range"]).drop("range")


def training_history(pairs: DataFrame, rows: DataFrame, distinct: bool = True) -> DataFrame:
    """``pairs``: config keys matched to run logs; ``rows``: log rows (see
    ``staging.log_rows``), copies of a row allowed unless ``distinct`` is False.

    Rows are joined to the per-run side in ranges (see :func:`with_runs`), because many runs are too
    much to broadcast, and one may hold a large share of all rows. Copies of a log row share its
    log_row_id and are equal in every column, so (config_id, log_row_id) identifies a
    history row; copies are dropped after the join by grouping on it, with the run's
    names as further keys and every numeric column taken from the copies (they agree).
    That keeps a hash aggregate, lets results that use a few columns read and shuffle
    only those, lets a filter on runs (the top-N curves) reach the rows before the
    shuffle, and the shuffle key spreads even the longest run over all tasks. Rows are
    counted first and dealt by that key before they are grouped, so a task holds a bounded
    number of them. A name held by two configs keeps its rows once per config.
    """
    runs = pairs.where(F.col("history_ok")).select(
        "file_id", "collection_id", "config_id", "experiment", "label"
    )
    joined = (with_runs(rows, runs) if distinct else rows.join(runs, "file_id")).select(
        "log_row_id",
        "collection_id",
        "config_id",
        "row_idx",
        "experiment",
        "label",
        "epoch",
        *METRICS,
        *[floored_error(m).alias(f"error_{m}") for m in METRICS],
        *LOSSES,
    )
    if distinct:
        keys = ["config_id", "log_row_id", "collection_id", "experiment", "label"]
        values = [c for c in joined.columns if c not in keys]
        # max, not first: copies agree, and a deterministic aggregate under plain column
        # references lets the optimizer push a filter on the keys below it (the error
        # rates are computed per row above for the same reason).
        joined = in_small_parts(joined, rows.count(), "log_row_id").groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])
    return joined.select(*HISTORY_COLUMNS)


def history_runs(pairs: DataFrame, peaks_by_file: DataFrame) -> DataFrame:
    """One row per run of the history (a history run whose log has at least one row):
    collection_id, config_id, experiment, label, peak. Results about runs rather than
    rows (labels, counts, rankings) start here instead of from the rows."""
    runs = pairs.where(F.col("history_ok")).select(
        "file_id", "collection_id", "config_id", "experiment", "label"
    )
    return runs.join(peaks_by_file, "file_id").drop("file_id")


def _run_order():
    return [F.desc_nulls_last("peak"), F.asc("experiment"), F.asc("config_id")]


def top_experiments(peaks: DataFrame, top_n: int | None = 10) -> DataFrame:
    """The top_n runs of ``peaks`` (config_id, experiment, peak), NULL peaks last, ties
    by name then config_id; None or 0 keeps every run. ``rank`` is the position from 1."""
    check_top_n(top_n)
    if top_n:
        kept = peaks.orderBy(*_run_order()).limit(top_n)
        return kept.withColumn("rank", F.row_number().over(Window.orderBy(*_run_order())).cast("long"))
    return with_position(peaks, _run_order(), "rank")


def keep_top_runs(history: DataFrame, peaks: DataFrame, top_n: int | None) -> DataFrame:
    """History rows of the top_n runs (all runs for None or 0)."""
    check_top_n(top_n)
    if not top_n:
        return history
    keys = limit_keys(top_experiments(peaks, top_n).select("config_id"), top_n)
    return history.join(keys, "config_id", "left_semi")


def curves(history: DataFrame, views: Sequence[tuple[str, Sequence[str]]] = VIEWS) -> DataFrame:
    """Unpivot history rows into (view, metric, value, log10_value) rows; values are
    copied with NULLs kept, and the log value is NULL outside the log views."""
    entries = [
        F.struct(F.lit(view).alias("view"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for view, columns in views
        for m in columns
    ]
    return (
        history.select("config_id", "experiment", "label", "row_idx", "epoch", F.inline(F.array(*entries)))
        .withColumn(
            "log10_value",
            F.when(F.col("view").isin(*LOG_VIEWS), log10_positive("value")).cast("double"),
        )
        .select(*CURVE_COLUMNS)
    )


def training_curves(history: DataFrame, peaks: DataFrame, top_n: int | None = None) -> DataFrame:
    """Long-form metric, loss and error curves of the top_n runs by ``peaks``."""
    return curves(keep_top_runs(history, peaks, top_n))


def epoch_order(history: DataFrame) -> DataFrame:
    """Each run's points numbered in epoch order (NULL epochs last, then row_idx).

    Points are numbered within a range of epochs, and the counts of the run's earlier ranges are
    added, so a run that holds most rows is spread over tasks and no row is written."""
    points = history.select("config_id", "row_idx", "epoch").withColumn(
        "range",
        F.struct(
            F.col("epoch").isNull().alias("last"), F.floor(F.coalesce("epoch", "row_idx") / RANGE).alias("number")
        ),
    )
    earlier = Window.partitionBy("config_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        points.groupBy("config_id", "range")
        .count()
        .select("config_id", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("config_id", "range").orderBy(F.asc_nulls_last("epoch"), "row_idx")
    return (
        points.withColumn("place", F.row_number().over(within))
        .join(before, ["config_id", "range"])
        .select("config_id", "row_idx", "epoch", (F.col("before") + F.col("place")).alias("point_order"))
    )


def label_by_experiment(runs: DataFrame) -> DataFrame:
    """The label of each (collection, run name) of the history (``runs``: see
    :func:`history_runs`)."""
    return runs.groupBy("collection_id", "experiment").agg(F.min("label").alias("label"))


def sorted_labels(runs: DataFrame, top_n: int | None = None) -> DataFrame:
    """Distinct labels of the curves' runs in code-point order, with how many distinct
    runs carry each (the chart legend). ``runs``: see :func:`history_runs`; the labels
    are those of every curve view, which all show the same runs."""
    check_top_n(top_n)
    if top_n:
        keys = top_experiments(runs.select("config_id", "experiment", "peak"), top_n)
        runs = runs.join(limit_keys(keys.select("config_id"), top_n), "config_id", "left_semi")
    labels = runs.groupBy("label").agg(F.count_distinct("experiment").alias("n_experiments"))
    if top_n:
        # At most top_n labels: one ordered window over that bounded list.
        positioned = labels.withColumn("position", F.row_number().over(Window.orderBy("label")).cast("long"))
    else:
        positioned = with_position(labels, [F.asc("label")], "position")
    return positioned.select("label", "position", "n_experiments")


def condensed_curves(runs: DataFrame, epoch_logs: DataFrame, columns: list[str], n_bins: int) -> DataFrame:
    """Curves of any measures, each run's epochs divided into at most ``n_bins`` equal bins.

    Every value is counted in one bin, so that nothing is lost, however long a run is. Repeated log
    rows count once. Rows are dealt by bin, so a task drops copies and condenses a bounded part of them."""
    known = {f.name for f in epoch_logs.schema if f.dataType.simpleString() == "double"}
    if not columns or not set(columns) <= known:
        raise ValueError(f"measures must be some of {sorted(known)}, not {columns}")
    if n_bins < 1:
        raise ValueError("n_bins must be at least 1")
    filled = epoch_logs.where(F.col("epoch").isNotNull())
    spans = filled.groupBy("file_id").agg(F.min("epoch").alias("lo"), F.max("epoch").alias("hi"))
    measures = list(dict.fromkeys(columns))
    binned = (
        filled.select("log_row_id", "file_id", "epoch", *[nan_to_null(c).alias(f"value_{c}") for c in measures])
        .join(runs.select("file_id", "experiment").join(spans, "file_id"), "file_id")
        .withColumn("bin", F.expr(f"(epoch - lo) * {int(n_bins)} div (hi - lo + 1)"))
        .drop("lo", "hi")
    )
    keys = ["file_id", "bin", "experiment"]

    def condensed(measure: str) -> Column:
        value = F.col(f"value_{measure}")
        epoch = F.when(value.isNotNull(), F.col("epoch"))
        found = {
            "first_epoch": F.min(epoch),
            "last_epoch": F.max(epoch),
            "n_values": F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": F.avg(value),
        }
        columns = [c.alias(name) for name, c in found.items()]
        return F.struct(F.lit(measure).alias("measure"), *columns).alias(f"of_{measure}")

    return (
        in_small_parts(binned, epoch_logs.count(), "file_id", "bin")
        .dropDuplicates(["log_row_id", *keys])
        .groupBy(*keys)
        .agg(*[condensed(m) for m in measures])
        .select(*keys, F.inline(F.array(*[f"of_{m}" for m in measures])))
        .where(F.col("n_values") > 0)
        .select(
            "file_id", "measure", "bin", "experiment",
            "first_epoch", "last_epoch", "n_values", "min_value", "max_value", "mean_value",
        )
    )


def early_stops(runs: DataFrame, epoch_logs: DataFrame, patience: Sequence[int]) -> DataFrame:
    """Where each run would have stopped after ``patience`` rows without a better mAP50-95, and what
    that would have saved and lost; one row per run and patience.

    Rows are numbered, and compared with the best score so far, within ranges of a log; what the
    earlier ranges hold is added. Only the improving rows of a run are then looked at together."""
    if not patience or len(set(patience)) < len(patience) or min(patience) < 1:
        raise ValueError("patience must be distinct positive numbers")
    rows = (
        epoch_logs.select("log_row_id", "file_id", "row_idx", nan_to_null("map50_95").alias("score"))
        .dropDuplicates(["log_row_id"])
        .join(runs.select("file_id"), "file_id", "left_semi")
        .withColumn("range", F.floor(F.col("row_idx") / RANGE))
    )
    ranges = rows.groupBy("file_id", "range").agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("top"))
    earlier = Window.partitionBy("file_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(
        "file_id",
        "range",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.max("top").over(earlier).alias("top_before"),
    )
    order = Window.partitionBy("file_id", "range").orderBy("row_idx", "log_row_id")
    best = F.greatest(F.max("score").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.col("top_before"))
    better = (
        rows.join(before, ["file_id", "range"])
        .withColumn("row", F.row_number().over(order) + F.col("rows_before"))
        .withColumn("best", best)
        .where(F.col("score").isNotNull() & (F.col("best").isNull() | (F.col("score") > F.col("best"))))
    )
    totals = ranges.groupBy("file_id").agg(F.sum("n").alias("n_rows"), F.max("top").alias("highest"))
    following = Window.partitionBy("file_id").orderBy("row")
    # A run stops after an improving row when the next one, or the end, is too far away.
    stops = (
        better.withColumn("next", F.lead("row").over(following))
        .join(totals, "file_id")
        .withColumn("patience", F.explode(F.array(*[F.lit(int(p)) for p in patience])))
        .withColumn("stop", F.col("row") + F.col("patience"))
        .withColumn("stops", (F.col("stop") <= F.col("n_rows")) & (F.col("next").isNull() | (F.col("next") > F.col("stop"))))
        .groupBy("file_id", "patience", "n_rows", "highest")
        .agg(
            F.min(F.when(F.col("stops"), F.struct("stop", "score"))).alias("first"),
            F.max("score").alias("last_score"),
        )
    )
    stop_row = F.coalesce("first.stop", "n_rows")
    kept = F.coalesce("first.score", "last_score")
    return stops.join(runs.select("file_id", "experiment"), "file_id").select(
        "file_id",
        "patience",
        "experiment",
        F.col("first").isNotNull().alias("stopped"),
        stop_row.alias("stop_row"),
        (F.col("n_rows") - stop_row).alias("rows_saved"),
        kept.alias("kept_map50_95"),
        (F.col("highest") - kept).alias("lost_map50_95"),
    )


def run_restarts(runs: DataFrame, epoch_logs: DataFrame) -> DataFrame:
    """The parts of every log that starts over, one row for each: a part ends where the epoch number does not
    rise. ``runs`` has file_id and experiment.

    Restarts are found within ranges of a log, each told the last epoch of the one before. What a range holds
    of each part is added up first, and only these sums of a log meet, so a long run is spread over tasks."""
    rows = (
        epoch_logs.where(F.col("epoch").isNotNull())
        .select("log_row_id", "file_id", "row_idx", "epoch", "logged_at", nan_to_null("map50_95").alias("score"))
        .dropDuplicates(["log_row_id"])
        .join(runs.select("file_id"), "file_id", "left_semi")
        .withColumn("range", F.floor(F.col("row_idx") / RANGE))
    )
    last = F.max_by("epoch", F.struct("row_idx", "log_row_id"))
    before = rows.groupBy("file_id", "range").agg(last.alias("last")).select(
        "file_id", "range", F.lag("last").over(Window.partitionBy("file_id").orderBy("range")).alias("last_before")
    )
    order = Window.partitionBy("file_id", "range").orderBy("row_idx", "log_row_id")
    previous = F.coalesce(F.lag("epoch").over(order), F.col("last_before"))
    of_range = (
        rows.join(before, ["file_id", "range"])
        .withColumn("starts", (previous.isNull() | (F.col("epoch") <= previous)).cast("long"))
        .withColumn("piece", F.sum("starts").over(order))
        .groupBy("file_id", "range", "piece")
        .agg(
            F.max("starts").alias("starts"),
            F.min(F.struct("row_idx", "log_row_id", "epoch", "logged_at")).alias("first"),
            F.max(F.struct("row_idx", "log_row_id", "epoch")).alias("last"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max("score").alias("best"),
        )
    )
    parts = (
        of_range.withColumn("part", F.sum("starts").over(Window.partitionBy("file_id").orderBy("range", "piece")))
        .groupBy("file_id", "part")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_rows").alias("n_rows"),
            F.max("best").alias("best_map50_95"),
        )
    )
    of_file = Window.partitionBy("file_id")
    return (
        parts.withColumn("parts", F.max("part").over(of_file))
        .withColumn("reached", F.lag("last.epoch").over(of_file.orderBy("part")))
        .where(F.col("parts") > 1)
        .join(runs.select("file_id", "experiment"), "file_id")
        .select(
            "file_id",
            "part",
            "experiment",
            F.col("first.row_idx").alias("first_row_idx"),
            F.col("first.logged_at").alias("started_at"),
            F.col("first.epoch").alias("first_epoch"),
            F.col("last.epoch").alias("last_epoch"),
            "n_rows",
            "best_map50_95",
            (F.col("reached") - F.col("first.epoch") + 1).alias("epochs_redone"),
        )
    )
