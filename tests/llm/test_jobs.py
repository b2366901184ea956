"""The corpus queries on one small folder of tables made up for the test: their columns, and digests against
plain Python."""

import re
from hashlib import sha256

import pytest
from made_up import corpus

from trainscope.llm import jobs

COLUMNS = {
    "near_duplicate_groups": "doc_id n_shingles component_id kept",
    "passage_digest": "doc_id n_words n_removed kept_sha256",
    "line_digest": "doc_id n_lines n_dropped kept_sha256",
    "page_texts": "page_id url text n_chars",
    "document_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "packed_pieces": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "quality_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept score",
    "token_file_digest": "doc_id start n_tokens ids_crc32",
    "benchmark_overlap": "doc_id n_words n_hit n_items items_sha256 contaminated",
    "fingerprint_groups": "doc_id fingerprint component_id",
    "filled_middles": "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
    "benchmark_rankings": "item_id rank doc_id score",
}
ROWS = corpus(17)
ITEMS = [("a", ROWS[3][1]), ("b", "nothing alike")]
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = f"{scratch}/corpus-tables"
    tables = {
        "documents": (ROWS, "doc_id long, text string"),
        "labels": ([(d, 1, 0) for d, _ in ROWS[:20]], "doc_id long, quality int, toxic int"),
        "benchmark": (ITEMS, "item_id string, text string"),
        "pages": ([(1, "u", "<article>one &amp; two</article>"), (2, "v", None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("name", COLUMNS)
def test_columns(spark, folder, name):
    result = getattr(jobs, name)(spark, folder)
    assert result.columns == COLUMNS[name].split()
    if "doc_id" == result.columns[0] and name != "packed_pieces":
        assert sorted(r[0] for r in result.select("doc_id").collect()) == sorted(d for d, _ in ROWS)


def test_passage_digest(spark, folder):
    """Words covered by 35-word windows that start anywhere else too."""
    words = {d: re.findall("[^\x20\x09-\x0d]+", t or "") for d, t in ROWS}
    seen = {}
    for found in words.values():
        for i in range(len(found) - 34):
            window = tuple(found[i : i + 35])
            seen[window] = seen.get(window, 0) + 1
    want = {}
    for d, found in words.items():
        gone = {i + k for i in range(len(found) - 34) if seen[tuple(found[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        want[d] = (len(found), len(gone), sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in jobs.passage_digest(spark, folder).collect()} == want
    assert any(n for _, n, _ in want.values())


def test_line_digest(spark, folder):
    """Lines of ten characters or more that a document with a smaller id holds."""
    texts = {d: (t or "").split("\n") for d, t in ROWS}
    first = {}
    for d in sorted(texts):
        for line in texts[d]:
            first.setdefault(line.strip(" \t\n\r\x0b\x0c").translate(UPPER), d)
    want = {}
    for d, lines in texts.items():
        keys = [line.strip(" \t\n\r\x0b\x0c").translate(UPPER) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 10 or first[key] == d]
        want[d] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    assert {r[0]: tuple(r[1:4]) for r in jobs.line_digest(spark, folder).collect()} == want
    assert any(n for _, n, _ in want.values())


def test_benchmark_overlap(spark, folder):
    """Words inside any 13-word window of an item, or inside a whole shorter item."""

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(UPPER))

    windows = {}
    for item, text in ITEMS:
        found = words(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i : i + 13]), set()).add(item)
    want = {}
    for d, text in ROWS:
        found, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                here = windows.get(tuple(found[i : i + size]))
                if here:
                    items |= here
                    hit.update(range(i, i + size))
        digest = sha256(",".join(sorted(items)).encode()).hexdigest()
        want[d] = (len(found), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(found))
    assert {r[0]: tuple(r[1:6]) for r in jobs.benchmark_overlap(spark, folder).collect()} == want
    assert any(row[-1] for row in want.values())


def test_near_duplicate_groups(spark, folder):
    """Documents linked where three quarters of all their five-word shingles are in both."""
    sets = {}
    for d, text in ROWS:
        found = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(UPPER))
        sets[d] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    want = {d: (len(sets[d]), group[d], group[d] == d) for d in sets}
    assert {r[0]: tuple(r[1:4]) for r in jobs.near_duplicate_groups(spark, folder).collect()} == want
    assert not all(kept for _, _, kept in want.values())
