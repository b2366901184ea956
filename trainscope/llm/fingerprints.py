"""Group documents whose SimHash fingerprints differ in a few bits, by hashing balls that meet halfway.

1. Every text gets a 64-bit fingerprint: a bit is set when more than half of the text's shingle
   hashes have it set. Equal fingerprints are one node, however many documents share them.
2. Two fingerprints at a distance of 3 or less meet halfway, at 1.5 bits from each: after one bit is
   flipped and one is left open, they are equal. Every fingerprint emits its variants within that ball.
   To shuffle 196 of them instead of 4,096, the open bit is first only told by its block of 16 bits.
3. Variants are shuffled. Only fingerprints that meet there are told apart by the exact open bit; those
   still equal lie within the distance of each other, so linking each with the smallest connects them
   all. The work grows with the fingerprints that meet, not with their pairs.
4. Links are deduplicated, their distances verified, and connected fingerprints form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainscope.llm.components import connected_components
from trainscope.llm.spans import WHITE_SPACE, slices, words
from trainscope.llm.tables import quoted
from trainscope.session import materialize

SHINGLE = 3
SEED = 42
DISTANCE = 3
BITS = 64
BLOCK_BITS = 16
# Shingles hashed, and rows that meet compared, at one time.
SHINGLES_AT_ONCE = 1 << 17
ROWS_AT_ONCE = 1 << 15


def shingle_spans(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of every text: the bytes of the texts with one space between words, where each
    shingle starts and ends there, and the number of the text it belongs to."""
    found = words(text, lower=True)
    kept = ~WHITE_SPACE[found.data]
    kept[found.ends[found.ends < len(kept)]] = True
    data = found.data[kept]
    data[WHITE_SPACE[data]] = 0x20
    place = np.zeros(len(kept) + 1, np.int64)
    np.cumsum(kept, out=place[1:])
    counts = np.diff(found.first)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), shingles)
    begins = np.cumsum(shingles) - shingles
    first = found.first[owner] + np.arange(len(owner)) - begins[owner]
    last = first + np.minimum(counts[owner], size) - 1
    return data, place[found.starts[first]], place[found.ends[last]], owner


def fingerprints(text: pa.Array, size: int = SHINGLE) -> np.ndarray:
    """The 64-bit fingerprint of every text; zero without words."""
    data, starts, ends, owner = shingle_spans(text, size)
    raw = data.tobytes()
    ones = np.zeros((len(text), BITS), np.int64)
    for i in range(0, len(owner), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        spans = zip(starts[part].tolist(), ends[part].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(raw[a:b], SEED) for a, b in spans), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        texts, begins = np.unique(owner[part], return_index=True)
        ones[texts] += np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
    most = 2 * ones > np.bincount(owner, minlength=len(text))[:, None]
    return np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()


def _fingerprinted(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            values = fingerprints(part.column(1), size).view(np.int64)
            yield pa.record_batch([part.column(0), pa.array(values)], ["id", "fingerprint"])


def _flips(places: list[int], most: int) -> list[int]:
    """Masks of up to `most` of the bits at these places."""
    return [sum(1 << p for p in chosen) for n in range(most + 1) for chosen in combinations(places, n)]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask


def _variants(fingerprint: Column, distance: int) -> Column:
    """The ball around a fingerprint: (block, variant) for every block that is left open and every way to
    flip up to half the distance of the other bits."""
    ball = []
    for block in range(BITS // BLOCK_BITS):
        closed = [p for p in range(BITS) if p // BLOCK_BITS != block]
        keep = sum(1 << p for p in closed)
        ball += [(block, _signed(keep), _signed(flip)) for flip in _flips(closed, distance // 2)]
    masks = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("block", "keep", "flip"), m)]) for m in ball]
    return F.inline(F.array(*masks))


def _meet(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints under the same variant, from rows sorted by block and variant.

    Fingerprints are distinct, so a variant holds 3.2 million at most for a distance of 3."""
    rest = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])], axis=1)
        changes = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        cut = changes[-1] if len(changes) else 0
        rest = rows[:, cut:]
        yield from _linked(rows[:, :cut], distance)
    yield from _linked(rest, distance)


def _linked(rows: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links within complete lists of fingerprints under their (block, variant)."""
    same = (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)
    number = np.concatenate([[0], np.cumsum(~same)])[: rows.shape[1]]
    meets = np.append(same, False) | np.append(False, same) if rows.shape[1] else np.zeros(0, bool)
    (block, variant, fingerprint), number = rows[:, meets], number[meets]
    for i in range(0, BITS // BLOCK_BITS):
        here = block == i
        shift = np.uint64(i * BLOCK_BITS)
        inner = (fingerprint[here].view(np.uint64) >> shift) & np.uint64(2**BLOCK_BITS - 1)
        outside = (fingerprint[here] ^ variant[here]).view(np.uint64) & ~(np.uint64(2**BLOCK_BITS - 1) << shift)
        left = distance // 2 - np.bitwise_count(outside).astype(np.int64)
        yield from _links_of_block(number[here], inner, left, fingerprint[here])


def _links_of_block(
    number: np.ndarray, inner: np.ndarray, left: np.ndarray, fingerprint: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compare the open block: one bit of it is left open, and as many flipped as are `left` over."""
    begins = np.append(np.flatnonzero(np.diff(number, prepend=-1)), len(number))
    cuts = np.searchsorted(begins, np.arange(0, len(number), ROWS_AT_ONCE))
    cuts = np.unique(np.append(begins[cuts], len(number)))  # whole lists only
    for part in map(slice, cuts[:-1], cuts[1:]):
        found = [np.zeros((2, 0), np.int64)]
        for open_bit in range(BLOCK_BITS):
            others = [p for p in range(BLOCK_BITS) if p != open_bit]
            rows, keys = [], []
            for flips in range(int(left[part].max()) + 1):
                may = np.flatnonzero(left[part] >= flips)
                masks = [sum(1 << p for p in chosen) for chosen in combinations(others, flips)]
                values = inner[part][may] & ~np.uint64(1 << open_bit)
                keys.append((values[:, None] ^ np.array(masks, np.uint64)).ravel())
                rows.append(np.repeat(may, len(masks)))
            row = np.concatenate(rows)
            key = np.concatenate(keys) | (number[part][row].astype(np.uint64) << np.uint64(BLOCK_BITS))
            order = np.lexsort((fingerprint[part][row], key))
            key, member = key[order], fingerprint[part][row[order]]
            opens = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            smallest = np.repeat(member[opens], np.diff(np.append(opens, len(key))))
            links = np.stack([smallest, member])[:, smallest != member]
            found.append(np.unique(links, axis=1))
        links = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.record_batch([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def close_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between values of the column `fingerprint` that differ in `distance` bits or fewer;
    enough of them to connect all that a chain of such pairs connects."""
    variants = distinct.select("fingerprint", _variants(F.col("fingerprint"), distance)).select(
        "block",
        F.col("fingerprint").bitwiseAND(F.col("keep")).bitwiseXOR(F.col("flip")).alias("variant"),
        "fingerprint",
    )
    met = (
        variants.repartition("block", "variant")
        .sortWithinPartitions("block", "variant")
        .mapInArrow(lambda batches: _meet(batches, distance), "a long, b long")
    )
    return met.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def group_by_fingerprint(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE,
    distance: int = DISTANCE,
) -> DataFrame:
    """The fingerprint (`fingerprint`, a signed long) of every document and the group it belongs to
    (`component_id`, the smallest `id` connected to it by fingerprints at an odd `distance` or less).

    Shingles are `shingle` words parted by ASCII white space, with A to Z lower-cased, repeats included;
    fewer words are one shingle. Texts without words, null ones too, have fingerprint zero and are linked
    like any other. Repeated rows stay, each in the same group. Rows without an id have a fingerprint but
    no group and connect nothing. Other columns are ignored; an empty table gives an empty result.
    """
    if distance % 2 == 0:
        raise ValueError("balls leave one bit open, which takes an odd distance")
    rows = documents.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).alias("text"))
    found = materialize(rows.mapInArrow(lambda b: _fingerprinted(b, shingle), "id long, fingerprint long"))
    distinct = materialize(
        found.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("smallest_id"))
    )
    groups = connected_components(close_fingerprints(distinct, distance))
    placed = materialize(
        distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "smallest_id", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    ids = placed.groupBy("component").agg(F.min("smallest_id").alias("component_id"))
    of_fingerprint = placed.join(ids, "component").select("fingerprint", "component_id")
    return found.join(of_fingerprint, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )
