"""Experiment summary: each run's metrics at its best checkpoint, with its series, size
rank and latest benchmark figures.

The best row is aggregated per file before any join, so the joins below only touch one
row per run; the benchmark lookup is a left join, so a run without a benchmark line
stays with NULL figures and format 'N/A'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainscope.functions.measures import METRICS

SUMMARY_COLUMNS = (
    "collection_id",
    "config_id",
    "experiment",
    "series",
    "model_size",
    "size_order",
    "latency_ms",
    "fps",
    "size_mb",
    "format",
    "latency_std",
    *METRICS,
    "epoch",
)


def attach_benchmark(runs: DataFrame, latest: DataFrame) -> DataFrame:
    """Left-join the latest benchmark line by collection and exact run name; adds
    ``matched`` and replaces an unmatched format with 'N/A' (matched NULLs are kept)."""
    bench = latest.select(
        "collection_id",
        F.col("model").alias("experiment"),
        F.col("format").alias("_format"),
        "latency_ms",
        "fps",
        "size_mb",
        F.lit(True).alias("matched"),
    )
    return (
        runs.join(bench, ["collection_id", "experiment"], "left")
        .withColumn("matched", F.coalesce("matched", F.lit(False)))
        .withColumn("format", F.when(F.col("matched"), F.col("_format")).otherwise(F.lit("N/A")))
        .drop("_format")
    )
