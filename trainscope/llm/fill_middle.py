"""Rearrange documents so that a model learns to fill in their middle.

A document is cut into prefix, middle and suffix at two random units (code points, or what a pattern
matches, such as words). Its units form an indexable skip list: every link of a lane knows how many units
and how many code points it passes. Descending from the sparsest lane, the accumulated widths
lead to the code point at which a unit starts, without walking over the units before it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainscope.llm.tables import beside, quoted

# What stands before each part in a rearranged document.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percent of documents left as they are, and of the others whose suffix comes first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
STRIDE = 16


class SkipList:
    """The units of a text in lanes; each link of a lane passes `STRIDE` links of the lane below."""

    def __init__(self, widths: np.ndarray):
        """`widths` has the number of code points of every unit."""
        self.lanes = [(np.ones(len(widths), np.uint8), widths)]
        while len(self.lanes[-1][0]) > STRIDE:
            begins = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(w, begins, dtype=np.int64) for w in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """How many code points the first `rank` units have."""
        link = passed = 0
        for units, points in reversed(self.lanes):
            link *= STRIDE
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                passed += int(points[link])
                link += 1
        return passed


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of every unit. A unit reaches from the start of a match to that of the next; what
    stands before the first match belongs to the first unit. Without a pattern, each code point is one."""
    if unit is None:
        return np.ones(len(text), np.uint8)
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()] or [0] * bool(text)
    return np.diff(np.array([0, *starts[1:], len(text)] if starts else [0]))


def _cuts(text: Column, one: Column, two: Column, unit: str | None) -> Column:
    """The number of units of a text, and how many code points stand before each of two random cuts."""
    pattern = re.compile(unit) if unit else None

    @F.arrow_udf("n_units long, first long, second long")
    def cut(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        rows = []
        for value, *draws in zip(text, one.to_pylist(), two.to_pylist()):
            widths = unit_widths(value.as_py(), pattern)
            lanes = SkipList(widths)
            ranks = sorted(draw % (len(widths) + 1) for draw in draws)
            rows.append([len(widths), *map(lanes.code_points_before, ranks)])
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_units", "first", "second"])

    return cut(text, one, two)


def _draw(key: Column, number: int) -> Column:
    """An unsigned 32-bit number: the hexadecimal digits of a hash, eight for each number."""
    return F.conv(F.substring(key, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    unit: str | None = None,
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Every document as `text` with its middle moved to the end.

    Cuts and forms depend on the seed and the id alone. `form` is `psm` (prefix, suffix, middle), `spm`
    (suffix first) or `plain`: unchanged, for some documents and all that are empty or contain one of
    the marks. `prefix_chars` and `middle_chars` count code points, null for plain documents; `n_units` is
    the number of units, code points unless `unit` is a pattern. A null text is empty. Rows without
    an id share one draw, as do rows with the same id. Other columns are kept in `document`.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id_column)).cast("string"), F.lit(""))), 256)
    rows = documents.select(
        beside(documents, text_column), key.alias("key"), F.coalesce(F.col(quoted(text_column)), F.lit("")).alias("text")
    )
    cut = rows.withColumn("cut", _cuts(F.col("text"), _draw(F.col("key"), 0), _draw(F.col("key"), 1), unit))
    plain = (
        (F.col("text") == "")
        | F.col("text").rlike("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
        | (_draw(F.col("key"), 2) % 100 >= 100 - plain_percent)
    )
    suffix_first = _draw(F.col("key"), 3) % 100 < suffix_first_percent
    formed = cut.withColumn("form", F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    rearranged = F.col("form") != "plain"
    return formed.select(
        "document",
        F.col("cut.n_units").alias("n_units"),
        "form",
        F.when(rearranged, first).alias("prefix_chars"),
        F.when(rearranged, second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
        .alias("text"),
    )


def restored(text: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(text, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
