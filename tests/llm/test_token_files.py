"""Token files: exact round trips of ids, order and boundaries."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from made_up import corpus
from tokenizers import Tokenizer

from trainscope.llm.elias_fano import EliasFano
from trainscope.llm.token_files import TokenFile, pack_file, read_token_files, write_token_files
from trainscope.llm.tokens import WORDS_IN_A_CALL, Encoder, tokenizer_json


@given(st.lists(st.integers(0, 2**63), max_size=300))
def test_elias_fano_round_trip(values):
    values.sort()
    coded = EliasFano.encode(np.array(values, np.uint64))
    back, size = EliasFano.from_buffer(memoryview(coded.to_bytes() + b"more"))
    assert size == len(coded.to_bytes())
    assert back.decode().tolist() == values
    assert [back[i] for i in range(len(values))] == values


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 4000, 10_000))
    assert len(EliasFano.encode(ends).to_bytes()) < 2 * len(ends)


def test_token_file_gives_any_document():
    ids = np.arange(10, dtype=np.uint32) * 9000
    file = TokenFile(pack_file(ids, np.array([1, 1, 7, 10]), [None, -3, 5, 5]))
    assert [file.document_id(i) for i in range(4)] == [None, -3, 5, 5]
    assert [file.document(i).tolist() for i in range(4)] == [
        ids[:1].tolist(),
        [],
        ids[1:7].tolist(),
        ids[7:].tolist(),
    ]


SPACES = ["", " ", "  ", " a", "a ", "a  b", "\n a", "a\n b", "a \n b", "a  b　c", "<|endoftext|> x"]


LIBRARY = Tokenizer.from_str(tokenizer_json())
LIBRARY.encode_special_tokens = True


def whole(texts):
    return [e.ids for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("slots", [2, 1 << 12])
def test_encoder_equals_the_library(slots):
    texts = SPACES + [t or "" for _, t in corpus(2)]
    encoder = Encoder(tokenizer_json(), slots, most_ids=3000)
    for part in (texts[:20], texts[20:], texts):
        ids, first = encoder.encode(pa.array(part))
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == whole(part)


def test_many_new_words_take_several_calls():
    texts = [" ".join(f"w{n}x{i}" for i in range(20_000)) for n in range(2)]
    encoder, calls = Encoder(tokenizer_json()), []
    library = encoder._whole
    encoder._whole = lambda some: calls.append(sum(t.count(" ") for t in some)) or library(some)
    ids, first = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == whole(texts)
    assert sum(calls) == 2 * 19_999 and max(calls) <= WORDS_IN_A_CALL


@given(st.lists(st.text(alphabet=" \n\ta'sB1é .", max_size=12), max_size=4))
def test_encoder_equals_the_library_on_any_white_space(texts):
    ids, first = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == whole(texts)


ENCODER = Encoder(tokenizer_json())


def test_corpus_round_trip(spark):
    rows = corpus(4) + [(None, "no id"), (3, "an id that two rows have")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = read_token_files(spark, write_token_files(df, end_id=0, file_tokens=500)).collect()
    got.sort(key=lambda r: r["start"])
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r["doc_id"] for r in got] == [doc for doc, _ in order]
    want = [ids + [0] for ids in whole([t or "" for _, t in order])]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == want
    assert [r["start"] for r in got] == np.cumsum([0, *map(len, want[:-1])]).tolist()


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(spark, write_token_files(df, end_id=0)).collect() == []


def test_file_system_that_only_spark_knows(spark, scratch):
    os.makedirs(f"{scratch}/mounted")
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("fs.viewfs.mounttable.tokens.link./corpus", f"file://{scratch}/mounted")
    df = spark.createDataFrame([(2, "two words"), (1, "one")], "doc_id long, text string")
    folder = write_token_files(df, end_id=0, folder="viewfs://tokens/corpus/files")
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in read_token_files(spark, folder).collect()}
    one, two = whole(["one", "two words"])
    assert got == {1: [*one, 0], 2: [*two, 0]}
    # A loader maps a file and reads any document.
    file = spark.read.parquet(f"{folder}/index").first()["file"]
    mapped = TokenFile(np.memmap(f"{scratch}/mounted/files/files/{file}", mode="r"))
    assert mapped.document(mapped.documents - 1).tolist()[-1] == 0
