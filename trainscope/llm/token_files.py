"""Store a tokenized corpus as binary files for training loaders, and read it back.

A file holds the token ids of consecutive documents one after the other, in 16 or 32 bits
each, after a header with two Elias-Fano sequences: where each document ends, and the
document ids. A loader can memory-map a file and jump to any document without a table of
64-bit offsets. Documents are in ascending id order across files; `index` beside them says
where each file begins in the whole corpus. Spark writes and lists the files itself, so they may lie on
any file system that Spark can use.

Layout, little-endian: magic, bytes per token, documents, tokens, documents without an id,
lowest id, then the two sequences, padding to a multiple of 4 bytes, the ids, and a line feed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainscope.llm.elias_fano import EliasFano
from trainscope.llm.spans import slices
from trainscope.llm.tables import quoted
from trainscope.llm.tokens import encoder, tokenizer_json, with_end
from trainscope.session import fresh_folder

MAGIC = b"TOKENS1\n"
HEADER = struct.Struct("<8sIIQQq")
FILE_TOKENS = 4_000_000
# What tells a file from others and how much it holds.
FILE_KEYS = ("part", "number", "documents", "tokens")


def pack_file(ids: np.ndarray, ends: np.ndarray, names: list[int | None]) -> bytes:
    """The bytes of one file. Documents without an id come first, the rest in id order."""
    known = np.array([n for n in names if n is not None], np.int64)
    lowest = int(known[0]) if len(known) else 0
    width = 2 if len(ids) == 0 or int(ids.max()) < 1 << 16 else 4
    head = HEADER.pack(MAGIC, width, len(names), len(ids), len(names) - len(known), lowest)
    head += EliasFano.encode(ends).to_bytes()
    head += EliasFano.encode(known.view(np.uint64) - np.int64(lowest).view(np.uint64)).to_bytes()
    return head + bytes(-len(head) % 4) + ids.astype(f"<u{width}").tobytes()


class TokenFile:
    """Random access to the documents of one file, given its bytes or a memory map."""

    def __init__(self, buffer: bytes | memoryview):
        view = memoryview(buffer)
        magic, width, self.documents, size, self.unnamed, self.lowest = HEADER.unpack_from(view)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEADER.size
        self.ends, used = EliasFano.from_buffer(view[at:])
        at += used
        self.names, used = EliasFano.from_buffer(view[at:])
        at += used
        self.ids = np.frombuffer(view, f"<u{width}", size, at + -at % 4)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def document_id(self, i: int) -> int | None:
        return None if i < self.unnamed else self.lowest + self.names[i - self.unnamed]


def write_token_files(
    documents: DataFrame,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    file_tokens: int = FILE_TOKENS,
    folder: str | None = None,
) -> str:
    """Encode every text, add `end_id`, and write the files; returns their folder, by default a new one under
    the session's shared checkpoint folder. It must not exist yet.

    Files appear when the whole write is committed, whatever tasks were repeated. A null text is empty and gives `end_id` only; rows without an id come first;
    rows with equal ids are ordered by text. Other columns are ignored. An empty table gives
    no files.
    """
    spark = documents.sparkSession
    folder = (folder or fresh_folder(spark, "token-files")).rstrip("/")
    vocabulary = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, total = TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        names: list[int | None] = []

        def close() -> pa.RecordBatch:
            nonlocal number, total
            content = pack_file(np.concatenate(held), np.cumsum(np.concatenate(sizes)), names)
            row = [[part], [number], [len(names)], [total], [content]]
            for gathered in (held, sizes, names):
                gathered.clear()
            number, total = number + 1, 0
            return pa.record_batch([pa.array(c) for c in row], [*FILE_KEYS, "content"])

        for batch in batches:
            for rows in slices(batch, "text", 2 << 20):
                ids, first = with_end(*encoder(vocabulary.value).encode(rows.column(1)), end_id)
                held.append(ids)
                sizes.append(np.diff(first))
                names.extend(rows.column(0).to_pylist())
                total += len(ids)
                if total >= file_tokens:
                    yield close()
        if names:
            yield close()

    rows = documents.select(
        F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).alias("text")
    )
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = ordered.mapInArrow(pack, "part long, number long, documents long, tokens long, content binary")
    # The text writer puts the bytes of each row into a file as they are. The folders' names tell what a file
    # holds, so that listing them is enough for the index.
    files.withColumn("content", F.col("content").cast("string")).write.partitionBy(*FILE_KEYS).text(f"{folder}/files")
    index, start = [], 0
    for row in sorted(_files(spark, folder).select(*FILE_KEYS, "path").collect()):  # one for millions of tokens
        file = row["path"].rsplit("/", len(FILE_KEYS) + 1)[1:]
        index.append((row["part"], row["number"], "/".join(file), start, row["documents"], row["tokens"]))
        start += row["tokens"]
    schema = "part long, number long, file string, start long, documents long, tokens long"
    spark.createDataFrame(index, schema).coalesce(1).write.parquet(f"{folder}/index")
    return folder


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and content of the token files, with what their folders tell."""
    keys = [F.col(k).cast("long").alias(k) for k in FILE_KEYS]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/files")
    if FILE_KEYS[0] not in files.columns:  # no rows, so no folders
        files = files.withColumns({k: F.lit(None) for k in FILE_KEYS}).limit(0)
    return files.select(*keys, "path", "content")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: doc_id, `start` (tokens of all documents before it),
    `n_tokens` and `ids` (little-endian 32-bit)."""
    index = spark.read.parquet(f"{folder}/index")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if index.isEmpty():
        return spark.createDataFrame([], schema)
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(memoryview(content.as_buffer()))
                ends = np.array([0, *[file.ends[i] for i in range(file.documents)]], np.int64)
                names = file.lowest + file.names.decode().view(np.int64)
                ids = file.ids.astype("<u4")
                offsets = pa.py_buffer((4 * ends).astype(np.int32).tobytes())
                yield pa.record_batch(
                    [
                        pa.array([None] * file.unnamed + names.tolist(), pa.int64()),
                        pa.array(start + ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    # The index has one short row per file, the other side the files' whole content.
    files = _files(spark, folder).join(F.broadcast(index.select("part", "number", "start")), ["part", "number"])
    return files.select("start", "content").mapInArrow(read, schema)
