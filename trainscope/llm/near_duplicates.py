"""Group documents whose texts are nearly the same, by an inverted join of MinHash signatures.

1. Every text becomes the set of its word shingles, and the set a signature of `COORDINATES`
   minimum hashes. Two sets agree in a coordinate with a probability equal to their similarity.
   Texts with the same set are one class, represented by its smallest id.
2. A class is posted under its coordinate-value pairs. Similar sets agree in at least `MATCHES`
   coordinates, which allows to leave most postings out. Values that no other class has cannot
   agree (they are told where equal values meet), and of the n others any n - MATCHES + 1 must
   include an agreement: that prefix is merged, the rest is skipped. Classes with fewer than
   `MATCHES` others are skipped whole.
3. Where postings meet, agreements over whole signatures are counted. A first pass keeps for each
   class only the closest one before it in the list, which already connects large groups of copies;
   long lists are split into blocks for it, each class in one. A second pass keeps every pair of
   `MATCHES` or more that is not connected yet and may be similar enough by its parity sketches,
   which never underrate a pair. Lists of one component are done by then, and a large component in
   a list meets the others there without being paired with itself.
4. The full shingle sets of the pairs are compared, and what is similar enough is linked. Documents
   connected by links are a group.

With 128 coordinates and at least 78 agreements, the signatures of a pair at a similarity of exactly
0.75 fall short with a probability of about one in eight thousand, at 0.8 of one in ten million. A
document is only separated from its group when all of its links fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainscope.llm.components import connected_components
from trainscope.llm.shared_coordinates import RANGE_VALUES, shared_coordinates, unpacked
from trainscope.llm.spans import mix, slices, windows, words
from trainscope.llm.tables import quoted
from trainscope.session import materialize

SHINGLE = 5
PERCENT = 75
COORDINATES = 128
MATCHES = 78
# Least agreements of the pairs that the first pass keeps: most of them will be links.
CLOSE_MATCHES = 92
# Bits of a parity sketch. Every shingle flips one, so two sets differ in as many shingles at least as
# their sketches differ in bits.
PARITY_BITS = 2048
# Longest stretch of a posting list whose rows are compared with each other.
BLOCK = 2048
# Ways to split long lists for the first pass.
SPLITS = 3
# A table of ids up to this long (16 bytes each) is sent to every task, a longer one is joined.
MOST_BROADCAST_IDS = 2_000_000

_MASKS, _FACTORS = (
    np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, COORDINATES, dtype=np.uint64) for seed in (3, 4)
)
_FACTORS |= np.uint64(1)


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, one text after the other, and where each text
    begins (one more entry for the end). Fewer words than `size` are one shingle."""
    found = words(text, lower=True)
    hashes, document, counts = found.hashes(), found.document(), np.diff(found.first)
    shingles = windows(hashes, size)
    inside = document[: len(shingles)] == document[size - 1 :] if len(shingles) else np.zeros(0, bool)
    owner, shingles = document[: len(shingles)][inside], shingles[inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array(
        [windows(hashes[found.first[d] : found.first[d + 1]], counts[d])[0] for d in short], np.uint64
    )
    owner = np.concatenate([owner, short])
    shingles = np.concatenate([shingles, mix(whole ^ np.uint64(1))])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 32-bit minimum hashes for every set, which must not be empty."""
    out = np.empty((len(first) - 1, COORDINATES), np.uint32)
    for k in range(COORDINATES):
        values = ((shingles ^ _MASKS[k]) * _FACTORS[k]) >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(values, first[:-1]) if len(out) else 0
    return out


def parities(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of bytes for every set: which bits an odd number of its shingles hash to."""
    sets = len(first) - 1
    place = np.repeat(np.arange(sets) * PARITY_BITS, np.diff(first))
    place += (mix(shingles ^ np.uint64(3)) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(place, minlength=sets * PARITY_BITS).reshape(sets, PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1)


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            shingles, first = shingle_sets(part.column(1), shingle)
            sizes = np.diff(first)
            filled = sizes > 0
            begins = np.append(first[:-1][filled], first[-1])
            sums = [np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)]
            if filled.any():
                for total, hashes in zip(sums, (shingles, mix(shingles ^ np.uint64(2)))):
                    total[filled] = np.add.reduceat(hashes, first[:-1][filled])
            row_of = pa.array(np.cumsum(filled) - 1, pa.int64(), mask=~filled)
            sketches = [
                pa.array([row.tobytes() for row in rows], pa.binary()).take(row_of)
                for rows in (signatures(shingles, begins), parities(shingles, begins))
            ]
            yield pa.record_batch(
                [
                    part.column(0),
                    pa.array(sizes.astype(np.int64)),
                    *[pa.array(total.view(np.int64)) for total in sums],
                    *sketches,
                ],
                ["id", "n_shingles", "set_1", "set_2", "signature", "parity"],
            )


def _values(signature: pa.Array) -> np.ndarray:
    """The coordinate-value pairs of all signatures as hashes, a row for each."""
    rows = np.frombuffer(b"".join(signature.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return mix(rows.astype(np.uint64) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def _small(table: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast where it is short enough."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST_IDS else table


def _postings(sets: DataFrame) -> DataFrame:
    """Every set under the coordinate-value pairs of its prefix. `short` has one byte for every
    coordinate of the signature."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _values(batch.column("signature"))
            may = unpacked(np.asarray(batch.column("low")), np.asarray(batch.column("high")))
            posted = may & (np.cumsum(may, axis=1) <= may.sum(axis=1, keepdims=True) - MATCHES + 1)
            row, column = np.nonzero(posted)
            short = pa.array([r.tobytes() for r in (values & np.uint64(0xFF)).astype(np.uint8)], pa.binary())
            rows = pa.array(row)
            yield pa.record_batch(
                [
                    pa.array(values[row, column].view(np.int64)),
                    *[batch.column(name).take(rows) for name in ("id", "n_shingles", "parity")],
                    short.take(rows),
                ],
                ["value", "id", "n_shingles", "parity", "short"],
            )

    return sets.select("id", "n_shingles", "parity", "signature", "low", "high").mapInArrow(
        post, "value long, id long, n_shingles long, parity binary, short binary"
    )


def _blocks(rows: Column) -> Column:
    """How many blocks so many rows are split into: a power of two, so that blocks of lists of
    different lengths lie within each other and mostly hold the same neighbours."""
    return F.pow(2, F.greatest(F.lit(0), F.ceil(F.log2(rows / BLOCK)))).cast("long")


def _near_meetings(posts: DataFrame) -> DataFrame:
    """Every posting once, by where it meets others of its list. A long list is split into blocks, in
    one of `SPLITS` ways, so that what one list keeps apart another one brings together."""
    lists = posts.groupBy("value").count().where(F.col("count") > BLOCK)
    long_lists = _small(materialize(lists.select("value", _blocks(F.col("count")).alias("blocks"))))
    block = F.pmod(F.xxhash64("id", F.pmod("value", F.lit(SPLITS))), F.coalesce("blocks", F.lit(1)))
    return posts.join(long_lists, "value", "left").withColumn("meeting", F.xxhash64("value", block))


def _open_meetings(posts: DataFrame) -> DataFrame:
    """Postings of the lists that hold more than one component, by where they meet those of others.

    The largest component of a list and the rest are split into blocks, and every block of the one
    meets every block of the other. So a large group with few strangers in its list is sent once,
    and only the strangers are copied. Blocks of the rest meet each other too."""
    parts = posts.groupBy("value", "component").count().groupBy("value")
    lists = parts.agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.max("count").alias("n_main"),
        F.sum("count").alias("n"),
    ).where("n > n_main")
    fits = F.col("n") <= BLOCK
    lists = lists.select(
        "value",
        "main",
        F.when(fits, 1).otherwise(_blocks(F.col("n_main"))).alias("mains"),
        F.when(fits, 1).otherwise(_blocks(F.col("n") - F.col("n_main"))).alias("others"),
    )
    at_home = F.col("component") == F.col("main")
    block = F.pmod(F.xxhash64("id"), F.when(at_home, F.col("mains")).otherwise(F.col("others")))

    def up_to(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    of_main = F.transform(up_to("others"), lambda other: F.xxhash64("value", "block", other))
    of_rest = F.transform(up_to("mains"), lambda main: F.xxhash64("value", main, "block"))
    among_rest = F.transform(
        F.filter(up_to("others"), lambda other: other != F.col("block")),
        lambda other: F.xxhash64("value", F.lit(-1), F.least("block", other), F.greatest("block", other)),
    )
    places = F.when(at_home, of_main).otherwise(F.concat(of_rest, among_rest))
    met = posts.join(_small(materialize(lists)), "value").withColumn("block", block)
    return met.withColumn("meeting", F.explode(places))


def _met(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """All rows of a task in order of meeting and id; `kinds` are the columns of bytes."""
    gathered = list(batches)
    names = gathered[0].schema.names if gathered else ["meeting", "id", *kinds]
    out = {
        name: np.concatenate([np.zeros(0, np.int64), *[np.asarray(b.column(name)) for b in gathered]])
        for name in names
        if name not in kinds
    }
    order = np.lexsort((out["id"], out["meeting"]))
    out = {name: column[order] for name, column in out.items()}
    for name, kind in kinds.items():
        raw = b"".join(v for b in gathered for v in b.column(name).to_pylist())
        out[name] = np.frombuffer(raw, kind).reshape(len(order), -1 if len(order) else 0)[order]
    return out


def _pairs(met: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that meet, pair by pair: each row with the one 1, 2, 3, ... places before it."""
    meeting = met["meeting"]
    second, step = np.arange(1, len(meeting)), 1
    while len(second := second[second >= step]):
        second = second[meeting[second - step] == meeting[second]]
        for i in range(0, len(second), 1 << 15):
            part = second[i : i + (1 << 15)]
            yield part - step, part
        step += 1


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every posting the earlier one in its list that agrees most, if in CLOSE_MATCHES or more."""
    met = _met(batches, {"short": np.uint8})
    most = np.full(len(met["id"]), CLOSE_MATCHES - 1)
    partner = np.full(len(met["id"]), -1)
    for a, b in _pairs(met):
        agree = (met["short"][a] == met["short"][b]).sum(axis=1)
        closer = agree > most[b]
        most[b[closer]], partner[b[closer]] = agree[closer], a[closer]
    found = partner >= 0
    pairs = np.unique(np.stack([met["id"][partner[found]], met["id"][found]]), axis=1)
    yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _open_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Every pair with MATCHES agreements that no component connects and that may have `percent` of
    its union in common. Sets that have it differ in (100 - percent) of (100 + percent) parts of
    their shingles at most."""
    met = _met(batches, {"short": np.uint8, "parity": np.uint64})
    if not len(met["id"]):
        return
    component, size = met["component"], met["n_shingles"]
    found = [np.zeros((2, 0), np.int64)]
    for a, b in _pairs(met):
        new = component[a] != component[b]
        a, b = a[new], b[new]
        enough = (met["short"][a] == met["short"][b]).sum(axis=1) >= MATCHES
        a, b = a[enough], b[enough]
        differ = np.bitwise_count(met["parity"][a] ^ met["parity"][b]).sum(axis=1, dtype=np.int64)
        may = differ * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
        found.append(met["id"][np.stack([a[may], b[may]])])
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _links(sets: DataFrame, documents: DataFrame, shingle: int, percent: int, range_values: int) -> DataFrame:
    """Links (a, b) that connect all classes which a chain of similar sets connects."""
    marks = _small(materialize(shared_coordinates(sets, MATCHES, range_values)))
    posts = _postings(materialize(sets.join(marks, "id")))
    close = (
        _near_meetings(posts)
        .select("meeting", "id", "short")
        .repartition("meeting")
        .mapInArrow(_close_pairs, "a long, b long")
        .distinct()
    )
    links = materialize(_confirmed(materialize(close), documents, shingle, percent))
    known = _small(connected_components(links))
    placed = posts.join(known, F.col("id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    rest = (
        _open_meetings(placed)
        .select("meeting", "id", "component", "n_shingles", "short", "parity")
        .repartition("meeting")
        .mapInArrow(lambda batches: _open_pairs(batches, percent), "a long, b long")
        .distinct()
    )
    return links.unionByName(_confirmed(materialize(rest), documents, shingle, percent))


def _confirmed(pairs: DataFrame, documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    ids = _small(materialize(ids))
    texts = materialize(documents.join(ids, "id", "left_semi").dropDuplicates(["id"]))
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 2 << 20):
                (one, first), (two, second) = (shingle_sets(part.column(k), shingle) for k in (2, 3))
                similar = []
                for i in range(part.num_rows):
                    x, y = one[first[i] : first[i + 1]], two[second[i] : second[i + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    similar.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
    range_values: int = RANGE_VALUES,
) -> DataFrame:
    """The group of every document: `id`, `n_shingles` (size of its shingle set), `component_id`
    (smallest id connected to it) and `kept` (whether it is that one).

    Shingles are `shingle` words parted by ASCII white space, with A to Z lower-cased. Sets are
    linked when they have `percent` of their union in common; 75 or more, for which the signatures
    are made. A text without words is linked with nothing. Rows with the same id should be
    copies and get the same group. Rows without an id are left alone: no component, and kept. Other
    columns are ignored; an empty table gives an empty result.
    """
    if percent < PERCENT:
        raise ValueError(f"signatures find pairs with {PERCENT} percent in common or more")
    rows = documents.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).alias("text"))
    sketches = materialize(
        rows.mapInArrow(
            lambda batches: _sketches(batches, shingle),
            "id long, n_shingles long, set_1 long, set_2 long, signature binary, parity binary",
        )
    )
    same = ["n_shingles", "set_1", "set_2"]
    classes = materialize(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy(*same)
        .agg(
            F.min("id").alias("class"),
            F.min_by("signature", "id").alias("signature"),
            F.min_by("parity", "id").alias("parity"),
        )
    )
    sets = classes.select(F.col("class").alias("id"), "n_shingles", "signature", "parity")
    groups = connected_components(_links(sets, rows, shingle, percent, range_values))
    of_class = materialize(
        classes.join(groups, F.col("class") == F.col("node"), "left").select(
            *same, F.coalesce("component", "class").alias("component_id")
        )
    )
    found = sketches.select("id", *same).join(of_class, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(
        "id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
