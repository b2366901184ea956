"""Streaming jobs over log rows and benchmark lines as they land in a folder.

Log rows arrive as Parquet files (the ``epoch_logs`` schema) in a landing folder; a row may arrive
twice, and any time after it was logged. Every job keeps its progress in a checkpoint folder, so it
can be stopped and started again at any point:

* ``start_incremental_ingest`` appends each run-log row once to an epochs table;
* ``start_live_curves`` appends each history row's twelve curve rows once;
* ``start_live_best_checkpoint`` keeps one best row per log file current;
* ``start_latest_benchmarks`` keeps one latest line per model current.

The two appending jobs store the rows that arrive by day of arrival. Copies of a row share
``ingested_at``, so a micro-batch is only compared with the rows of the days it holds itself, however old
the job is, and no row is ever too late. Log files and configs may be registered after their rows: a
batch that finds new ones also appends what the rows stored earlier give for them, and readers
add what has been registered since the last batch.

The two jobs that keep a current state merge each micro-batch into a table with one row per key.
The value kept is a maximum, so repeated rows change nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trainscope.functions import measures
from trainscope.operators import benchmarks, checkpoint, history, staging
from trainscope.plans.reports import EPOCHS_COLUMNS
from trainscope.sources.store import BENCHMARK_ROWS_SCHEMA, EPOCH_LOGS_SCHEMA, TrackingStore
from trainscope.streaming import tables

# Files read per micro-batch; bounds the batch size when a backlog has built up.
MAX_FILES_PER_TRIGGER = 64

BEST_CHECKPOINT_SCHEMA = (
    "file_id bigint, collection_id bigint, experiment string, row_idx bigint, epoch bigint, "
    "map50 double, map50_95 double, precision double, recall double"
)

LATEST_BENCHMARK_SCHEMA = (
    "collection_id bigint, model string, bench_row_id bigint, row_idx bigint, format string, "
    "size_mb double, latency_ms double, fps double"
)

# What tells a log row from all others, and the day it arrived.
ROW_KEY = ["log_row_id", "file_id", "row_idx", "day"]

Store = Callable[[], TrackingStore]


def _landing(spark: SparkSession, landing_dir: str, schema) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .parquet(landing_dir)
    )


def _start(
    rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool, interval: str
) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


@dataclass(frozen=True)
class Appended:
    """A table that grows with the log rows: the runs registered in a store, told apart by ``keys`` and
    matched to rows by ``file_id``, and what the rows of these runs give."""

    runs: Callable[[TrackingStore], DataFrame]
    keys: list[str]
    result: Callable[[DataFrame, DataFrame], DataFrame]


def _usable_logs(now: TrackingStore) -> DataFrame:
    files = staging.log_file_runs(now.log_files, now.collections)
    return files.where(F.col("is_run_log") & F.col("read_error").isNull()).select("file_id", "collection_id", "experiment")


def _history_pairs(now: TrackingStore) -> DataFrame:
    runs = staging.run_logs(now.log_files, now.collections)
    pairs = staging.config_log_pairs(staging.config_keys(now.run_configs), runs).where("history_ok")
    return pairs.select("file_id", "collection_id", "config_id", "experiment", "label", "history_ok")


EPOCHS = Appended(_usable_logs, ["file_id"], lambda runs, rows: rows.join(runs, "file_id").select(*EPOCHS_COLUMNS))
CURVES = Appended(
    _history_pairs,
    ["file_id", "config_id"],
    lambda runs, rows: history.curves(history.training_history(runs, rows, distinct=False)),
)


def _known_runs(table_dir: str, current: DataFrame, before: int) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in current.schema)
    return tables.read_batches(current.sparkSession, f"{table_dir}/_runs", schema, before)


def _result(table: Appended, runs: DataFrame, rows: DataFrame) -> DataFrame:
    return table.result(runs, staging.log_rows(rows))


def _append_new(store: Store, table_dir: str, table: Appended) -> Callable[[DataFrame, int], None]:
    """A batch writer that appends what new log rows give for all runs, and earlier ones for new runs."""
    arrived = f"{table_dir}/_rows"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, current = batch.sparkSession, table.runs(store())
        known = _known_runs(table_dir, current, before=batch_id)
        tables.write_batch(current.join(known, table.keys, "left_anti"), f"{table_dir}/_runs", batch_id)
        runs = _known_runs(table_dir, current, before=batch_id + 1)
        added = runs.join(known, table.keys, "left_anti")

        day = F.coalesce(F.to_date("ingested_at").cast("string"), F.lit("none"))
        rows = batch.withColumn("day", day)
        days = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
        rows = rows.dropDuplicates(ROW_KEY)
        stored = tables.read_days(spark, arrived, batch.schema, days).where(F.col("batch") < batch_id)
        tables.write_days(rows.join(stored, ROW_KEY, "left_anti"), arrived, batch_id, days)

        new = tables.read_days(spark, arrived, batch.schema, days).where(F.col("batch") == batch_id)
        found = _result(table, runs, new)
        if not added.isEmpty():
            earlier = tables.read_days(spark, arrived, batch.schema).where(F.col("batch") < batch_id)
            found = found.unionByName(_result(table, added, earlier))
        tables.write_batch(found, table_dir, batch_id)

    return write


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of the batches that an appending job has finished."""
    paths = [tables.batch_path(table_dir, n) for n in tables.finished_batches(spark, table_dir)]
    return spark.read.parquet(*(paths or [table_dir]))


def _read_current(spark: SparkSession, store: Store, table_dir: str, table: Appended) -> DataFrame:
    """The appended rows and what runs registered since the last batch add to them."""
    current, finished = table.runs(store()), tables.finished_batches(spark, table_dir)
    if not finished:
        return _result(table, current, spark.createDataFrame([], EPOCH_LOGS_SCHEMA))
    late = current.join(_known_runs(table_dir, current, before=finished[-1] + 1), table.keys, "left_anti")
    appended = read_appended(spark, table_dir)
    if late.isEmpty():
        return appended
    rows = tables.read_days(spark, f"{table_dir}/_rows", EPOCH_LOGS_SCHEMA).where(F.col("batch") <= finished[-1])
    return appended.unionByName(_result(table, late, rows))


def read_epochs(spark: SparkSession, store: Store, table_dir: str) -> DataFrame:
    """The epochs table of :func:`start_incremental_ingest`, for the log files registered now."""
    return _read_current(spark, store, table_dir, EPOCHS)


def read_curves(spark: SparkSession, store: Store, table_dir: str) -> DataFrame:
    """The curves of :func:`start_live_curves`, for the log files and configs registered now."""
    return _read_current(spark, store, table_dir, CURVES)


def start_incremental_ingest(
    spark: SparkSession,
    store: Store,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append arriving rows of readable run logs to the epochs table at ``table_dir``.

    ``store`` reads the tracking store and is called for every batch, so that files registered
    while the job runs count. Read the table with :func:`read_epochs`."""
    rows = _landing(spark, landing_dir, EPOCH_LOGS_SCHEMA)
    return _start(rows, _append_new(store, table_dir, EPOCHS), checkpoint_dir, available_now, interval)


def start_live_curves(
    spark: SparkSession,
    store: Store,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the twelve long-form curve rows of every arriving history row, once for each config of
    its run. Read the table with :func:`read_curves`."""
    rows = _landing(spark, landing_dir, EPOCH_LOGS_SCHEMA)
    return _start(rows, _append_new(store, table_dir, CURVES), checkpoint_dir, available_now, interval)


BEST_KEYS = ("file_id", "collection_id", "experiment")


def start_live_best_checkpoint(
    spark: SparkSession,
    store: Store,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the best row of every run log current as rows arrive.

    The table holds the best row of every file with a score; which files are summarisable is
    looked up when it is read, with :func:`read_best_checkpoint`."""
    schema = BEST_CHECKPOINT_SCHEMA.replace("collection_id bigint, experiment string, ", "")
    columns = [c.split(" ")[0] for c in schema.split(", ")]

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.merge_batch(
            batch.select(*columns), table_dir, batch_id, ["file_id"], lambda r: checkpoint.keep_best(r).select(*columns)
        )

    rows = _landing(spark, landing_dir, EPOCH_LOGS_SCHEMA).select(
        "file_id", "row_idx", "epoch", *[measures.nan_to_null(m).alias(m) for m in measures.METRICS]
    )
    return _start(rows, write, checkpoint_dir, available_now, interval)


def read_best_checkpoint(spark: SparkSession, store: Store, table_dir: str) -> DataFrame:
    """The current best row of every summarisable run log."""
    schema = BEST_CHECKPOINT_SCHEMA.replace("collection_id bigint, experiment string, ", "")
    now = store()
    runs = staging.run_logs(now.log_files, now.collections)
    return checkpoint.best_checkpoint(runs, tables.read_keyed(spark, table_dir, schema))


def start_latest_benchmarks(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the latest line per (collection, model) current as benchmark files land.

    Read the table with :func:`read_latest_benchmarks`."""

    def latest(rows: DataFrame) -> DataFrame:
        return benchmarks.latest_per_model(rows).select(*rows.columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.merge_batch(batch, table_dir, batch_id, ["collection_id", "model"], latest)

    columns = [c.split(" ")[0] for c in LATEST_BENCHMARK_SCHEMA.split(", ")]
    lines = benchmarks.benchmark_lines(_landing(spark, landing_dir, BENCHMARK_ROWS_SCHEMA)).select(*columns)
    return _start(lines, write, checkpoint_dir, available_now, interval)


def read_latest_benchmarks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current latest line of every model."""
    return tables.read_keyed(spark, table_dir, LATEST_BENCHMARK_SCHEMA)
