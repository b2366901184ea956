"""Corpus queries: each applies one operator to a whole table and returns a digest of its
result, small enough to compare between runs and machines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainscope.llm import (
    chat,
    decontamination,
    extraction,
    fill_middle,
    fingerprints,
    line_dedup,
    near_duplicates,
    packing,
    passages,
    quality,
    ranked_search,
    sharding,
    token_files,
)

SHARDS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts differ by one at most."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_digest(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the formatted text and its mask."""
    back = chat.format_conversations(conversations).select(
        "conv_id",
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.trained_text(F.col("segments")).alias("trained"),
    )
    line = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def line_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after dropping the lines that an earlier document holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def contaminated() -> Column:
    """Whether a twentieth or more of a document's words (`n_hit` of `n_words`) are found."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in 13-word passages of benchmark items."""
    index = decontamination.build_index(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = decontamination.search(index, read_table(spark, folder, "benchmark"))
    counted = found.select(
        "document.doc_id",
        "n_words",
        decontamination.covered_words("hits").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    )
    return counted.withColumn("contaminated", contaminated())


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from the binary token files of the whole table."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), end_id=0)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, end_id=1).select(
        "document.doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether training should keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = quality.judge(docs, read_table(spark, folder, "labels"))
    return judged.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_text(read_table(spark, folder, "pages")).select(
        "document.page_id", "document.url", "text", F.length("text").cast("long").alias("n_chars")
    )


def passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removing runs of 35 words that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate(
        "repeats", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"]
    )
    return passages.remove_repeated_passages(docs).select(
        "document.doc_id",
        "n_words",
        removed.alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal texts that every document belongs to."""
    found = near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of those that differ in 3 bits or fewer."""
    found = fingerprints.group_by_fingerprint(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, and rebuilt from that."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fill_middle.fill_in_middle(docs).select(
        "document.doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = ranked_search.index_terms(read_table(spark, folder, "documents"))
    found = ranked_search.rank_documents(index, read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("item", "item_id")
