"""Benchmark lines: the latest per model and per export format, and name mismatches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainscope.functions.measures import nan_to_null

FIGURES = ("size_mb", "latency_ms", "fps")


def benchmark_lines(benchmark_rows: DataFrame) -> DataFrame:
    """Lines with a model; figures with NaN read as NULL. The file's own mAP50 is never
    used for ranking and is not carried."""
    return benchmark_rows.where(F.col("model").isNotNull()).select(
        "bench_row_id",
        "collection_id",
        "row_idx",
        "model",
        "format",
        *[nan_to_null(c).alias(c) for c in FIGURES],
    )


def latest_per_model(lines: DataFrame) -> DataFrame:
    """Reduce benchmark lines (or earlier reductions of them) to one line per
    (collection, model): the largest row_idx wins whole, NULLs kept, bench_row_id
    breaking ties. Reducing again over its own output changes nothing."""
    last = F.max_by(
        F.struct("bench_row_id", "row_idx", "format", *FIGURES),
        F.struct("row_idx", "bench_row_id"),
    )
    return lines.groupBy("collection_id", "model").agg(last.alias("b")).select("collection_id", "model", "b.*")


def latest_benchmark(benchmark_rows: DataFrame) -> DataFrame:
    """One line per (collection, model): the last in the file wins whole, NULLs kept."""
    return latest_per_model(benchmark_lines(benchmark_rows))


def format_comparison(benchmark_rows: DataFrame) -> DataFrame:
    """Latest figures of each (collection, model, export format), with its line count."""
    last = F.max_by(F.struct("latency_ms", "fps", "size_mb"), F.struct("row_idx", "bench_row_id"))
    return (
        benchmark_lines(benchmark_rows)
        .where(F.col("format").isNotNull())
        .groupBy("collection_id", "model", "format")
        .agg(last.alias("b"), F.count(F.lit(1)).alias("n_rows"))
        .select("collection_id", "model", "format", "b.latency_ms", "b.fps", "b.size_mb", "n_rows")
    )


def benchmark_ghosts(benchmark_rows: DataFrame, configs: DataFrame) -> DataFrame:
    """Benchmark models that no valid config of their collection names exactly."""
    names = configs.select("collection_id", F.col("experiment").alias("model"))
    return (
        benchmark_lines(benchmark_rows)
        .join(names, ["collection_id", "model"], "left_anti")
        .groupBy("collection_id", "model")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _simple_folding() -> tuple[str, str]:
    """Every character that Unicode simple case folding changes, and what it becomes. Characters
    that only full folding changes into several stay as their lower case."""
    changed = {}
    for c in map(chr, range(0x20000)):
        folded = c.casefold() if len(c.casefold()) == 1 else c.lower()
        if len(folded) == 1 and folded != c:
            changed[c] = folded
    return "".join(changed), "".join(changed.values())


def _loose(c: str):
    """A name without white space at its ends, its letters folded."""
    trimmed = F.regexp_replace(F.col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    before, after = _simple_folding()
    return F.translate(trimmed, before, after)


def near_miss_names(benchmark_rows: DataFrame, configs: DataFrame) -> DataFrame:
    """(collection, model, experiment) that differ but agree without white space at both ends and
    letter case. Matching itself stays exact; this only reports."""
    models = (
        benchmark_lines(benchmark_rows)
        .select("collection_id", "model")
        .distinct()
        .withColumn("loose", _loose("model"))
    )
    names = configs.select("collection_id", "experiment").distinct().withColumn(
        "loose", _loose("experiment")
    )
    return (
        models.join(names, ["collection_id", "loose"])
        .where(F.col("model") != F.col("experiment"))
        .select("collection_id", "model", "experiment")
    )


def deployment_choice(summary: DataFrame, benchmark_rows: DataFrame, budgets_ms: Sequence[float]) -> DataFrame:
    """For every device and latency budget, the run and export format with the best mAP50-95 that is fast
    enough, and how much mAP50 the export costs it. Ties go to the faster one, then by name."""
    if not budgets_ms or len(set(budgets_ms)) < len(budgets_ms) or min(budgets_ms) <= 0:
        raise ValueError("budgets must be distinct positive numbers")
    last = F.max_by(
        F.struct(nan_to_null("latency_ms").alias("latency_ms"), nan_to_null("map50").alias("exported")),
        F.struct("row_idx", "bench_row_id"),
    )
    exports = (
        benchmark_rows.where("model is not null and device is not null and format is not null")
        .groupBy("collection_id", F.col("model").alias("experiment"), "device", "format")
        .agg(last.alias("last"))
        .select("collection_id", "experiment", "device", "format", "last.*")
    )
    best = F.min(
        F.struct(
            (-F.col("map50_95")).alias("rank"),
            "latency_ms",
            "experiment",
            "config_id",
            "format",
            (F.col("map50") - F.col("exported")).alias("export_loss"),
        )
    )
    return (
        summary.select("collection_id", "experiment", "config_id", "map50", "map50_95")
        .join(exports, ["collection_id", "experiment"])
        .withColumn("budget_ms", F.explode(F.array(*[F.lit(float(b)) for b in budgets_ms])))
        .where(F.col("latency_ms") <= F.col("budget_ms"))
        .groupBy("device", "budget_ms")
        .agg(best.alias("best"))
        .select(
            "device",
            "budget_ms",
            "best.config_id",
            "best.experiment",
            "best.format",
            "best.latency_ms",
            (-F.col("best.rank")).alias("map50_95"),
            "best.export_loss",
        )
    )
