"""Spread documents over shards with a consistent-hash ring and bounded loads.

Every shard owns many places (virtual nodes) on a ring. A document hashes to a position
and belongs to the next place clockwise. No shard takes more than its capacity: what
overflows a full shard continues clockwise to the next place whose shard has room. With
`slack=0` the capacities add up to exactly the number of rows, so shard sizes differ by
one row at most; with more slack fewer rows leave their home shard, and fewer rows move
when shards are added.

The ring is divided into a fixed number of bins. Only the row count of each bin reaches
the driver, which plans there which rows of a bin go where; the rows themselves are
numbered bin by bin, in parallel, by DataFrame operations.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainscope.session import materialize

BINS = 1 << 14
PLACES = 64


def ring(shards: int, places: int = PLACES, bins: int = BINS) -> list[tuple[int, int]]:
    """(bin, shard) of every place, clockwise. A shard's places do not depend on how many
    other shards there are."""

    def position(shard: int, place: int) -> int:
        digest = hashlib.blake2b(f"{shard}:{place}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % bins

    return sorted((position(s, p), s) for s in range(shards) for p in range(places))


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard: an equal share, (1 + slack) times that with slack."""
    if slack > 0:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def plan(
    counts: dict[int, int], shards: int, slack: float = 0.0, places: int = PLACES, bins: int = BINS
) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each bin go: (bin, from row, up to row, shard, slot of the first).

    First every shard takes the rows that hash to its own places, up to its capacity;
    then the overflow, in ring order, walks clockwise to shards with room."""
    nodes = ring(shards, places, bins)
    positions = [b for b, _ in nodes]
    room = capacities(sum(counts.values()), shards, slack)
    taken = [0] * shards
    out, overflow = [], []

    def take(bin_: int, start: int, stop: int, shard: int) -> int:
        end = min(stop, start + room[shard])
        if end > start:
            out.append((bin_, start, end, shard, taken[shard]))
            taken[shard] += end - start
            room[shard] -= end - start
        return end

    for bin_ in sorted(counts):
        node = bisect_left(positions, bin_) % len(nodes)
        rest = take(bin_, 0, counts[bin_], nodes[node][1])
        if rest < counts[bin_]:
            overflow.append((node, bin_, rest))
    for node, bin_, rest in overflow:
        while rest < counts[bin_]:
            node = (node + 1) % len(nodes)
            rest = take(bin_, rest, counts[bin_], nodes[node][1])
    return out


def assign_shards(
    documents: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    slack: float = 0.0,
) -> DataFrame:
    """The shard and the slot within it (from 0, without gaps) of every row.

    Returns id, size (bytes of the UTF-8 text plus 8), text_crc32, shard and slot; other
    columns of the input are not read, whatever their names. Each row gets its own slot,
    repeated rows and rows with equal ids too. A null text counts as empty. A row without
    an id takes its position from the text. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    rows = materialize(
        documents.select(
            F.col(id_column).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("position", F.xxhash64(F.coalesce("id", "text_crc32")))
    ).withColumn("bin", F.pmod("position", F.lit(BINS)).cast("int"))
    counts = {r["bin"]: r["count"] for r in rows.groupBy("bin").count().collect()}
    placed = spark.createDataFrame(
        plan(counts, shards, slack),
        "bin int, first_row long, end_row long, shard int, first_slot long",
    )
    order = Window.partitionBy("bin").orderBy("position", "id", "text_crc32", "size")
    numbered = rows.withColumn("row", F.row_number().over(order) - F.lit(1))
    # At most one plan row per bin, place and shard: bounded by the ring, not by the data.
    return (
        numbered.join(F.broadcast(placed), "bin")
        .where((F.col("row") >= F.col("first_row")) & (F.col("row") < F.col("end_row")))
        .select(
            F.col("id").alias(id_column),
            "size",
            "text_crc32",
            "shard",
            (F.col("first_slot") + F.col("row") - F.col("first_row")).alias("slot"),
        )
    )
