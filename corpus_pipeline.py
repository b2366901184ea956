"""Turns the raw documents table into packed training sequences, stage by stage.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame; all but the last
return the columns they were given. A null text is an empty one, which the quality rules drop. Repeated rows
are judged alike. Rows without a doc_id are judged by quality and lose repeated lines, but stay when
near copies and benchmark passages are dropped, which goes by id. An empty table gives an empty result. `run` writes each stage's result as Parquet in the shared
checkpoint folder and reads it back, so a stage that is repeated starts from stored rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainscope.llm import decontamination, line_dedup, near_duplicates, packing, quality
from trainscope.llm.jobs import contaminated, read_table
from trainscope.llm.tables import unpacked
from trainscope.session import discard, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Ids of dropped documents up to this many (8 bytes each) are sent to every task.
MOST_BROADCAST_IDS = 2_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among `dropped`; those without an id stay."""
    dropped = materialize(dropped)
    small = dropped.count() <= MOST_BROADCAST_IDS
    return docs.join(F.broadcast(dropped) if small else dropped, "doc_id", "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repeat themselves or read unlike trusted ones."""
    judged = quality.judge(docs, read_table(spark, sf_dir, "labels"))
    return judged.where("kept").select("row.*")


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; every document stays."""
    cleaned = unpacked(line_dedup.drop_repeated_lines(docs), docs.columns, "text")
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def nearly_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    return _without(docs, groups.where("not kept").select(F.col("id").alias("doc_id")).distinct())


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items."""
    index = decontamination.build_index(docs.select("doc_id", "text"))
    found = decontamination.search(index, read_table(spark, sf_dir, "benchmark"))
    hit = found.select("document.doc_id", "n_words", decontamination.covered_words("hits").alias("n_hit"))
    kept = _without(docs, hit.where(contaminated()).select("doc_id").distinct())
    discard(index)  # as large as the texts, and the ids to drop are stored by now
    return kept


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed into sequences of 2048."""
    return packing.pack_documents(docs.select("doc_id", "text"), end_id=1).select(
        "document.doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", nearly_equal),
    ("benchmark decontamination", benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
