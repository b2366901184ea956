"""The experiment tracking store: five tables that describe collections of runs.

``collections``    one row per experiment folder (``root_path``, ``train_dir``, benchmark file)
``run_configs``    one row per ``list/*.yaml`` config file, already parsed
``log_files``      one row per ``results.csv`` found under a ``train_dir``
``epoch_logs``     one row per data line of a log file, bound to canonical columns
``benchmark_rows`` one row per line of a collection's benchmark CSV

Runs join on their name: ``run_configs.experiment_name`` equals the run folder of
``log_files.path`` and ``benchmark_rows.model`` within a collection.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = ("collections", "run_configs", "log_files", "epoch_logs", "benchmark_rows")

COLLECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("collection_id", T.LongType()),
        T.StructField("root_path", T.StringType()),
        T.StructField("train_dir", T.StringType()),
        T.StructField("benchmark_csv", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RUN_CONFIGS_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("collection_id", T.LongType()),
        T.StructField("config_path", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("model_size", T.StringType()),
        T.StructField("pretrained", T.BooleanType()),
        T.StructField("freeze_layers", T.StringType()),
        T.StructField("rect_mode", T.BooleanType()),
        T.StructField("batch_size", T.DoubleType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("early_stop_epochs", T.IntegerType()),
        T.StructField(
            "extra_args",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("description", T.StringType()),
        T.StructField("parse_error", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("collection_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("n_lines", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("read_error", T.StringType()),
    ]
)

EPOCH_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("log_row_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("map50", T.DoubleType()),
        T.StructField("map50_95", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("val_box_loss", T.DoubleType()),
        T.StructField("val_cls_loss", T.DoubleType()),
        T.StructField("val_dfl_loss", T.DoubleType()),
        T.StructField("train_box_loss", T.DoubleType()),
        T.StructField("train_cls_loss", T.DoubleType()),
        T.StructField("lr_pg0", T.DoubleType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

BENCHMARK_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("bench_row_id", T.LongType()),
        T.StructField("collection_id", T.LongType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("size_mb", T.DoubleType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("map50", T.DoubleType()),
        T.StructField("device", T.StringType()),
        T.StructField("measured_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "collections": COLLECTIONS_SCHEMA,
    "run_configs": RUN_CONFIGS_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "epoch_logs": EPOCH_LOGS_SCHEMA,
    "benchmark_rows": BENCHMARK_ROWS_SCHEMA,
}


@dataclass(frozen=True)
class TrackingStore:
    """The five store tables as DataFrames."""

    collections: DataFrame
    run_configs: DataFrame
    log_files: DataFrame
    epoch_logs: DataFrame
    benchmark_rows: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def table_path(store_dir: str, name: str) -> str:
    return os.path.join(store_dir, f"{name}.parquet")


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Read one store table with its declared schema (columns beyond it are ignored)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(store_dir, name))


def read_store(spark: SparkSession, store_dir: str) -> TrackingStore:
    """Read the tracking store kept as ``<store_dir>/<table>.parquet``."""
    return TrackingStore(**{name: read_table(spark, store_dir, name) for name in TABLE_NAMES})


def empty_store(spark: SparkSession) -> TrackingStore:
    """A store with every table empty, full schemas kept."""
    return TrackingStore(
        **{name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLE_NAMES}
    )
