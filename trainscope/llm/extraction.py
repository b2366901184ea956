"""Extract the main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its number of words,
its link density (the share of its words inside links), the same two for the blocks before and
after it, whether names in the markup around it hint at an article or at something beside it, and how
much running text its container holds, measured by the fullest container of the page. A decision
tree, trained on the small labelled table below, tells main text from menus, notices and the like, also
on pages whose markup gives no hint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainscope.llm.spans import slices
from trainscope.llm.tables import beside, quoted

# Blocks labelled by hand, one a line: words, link density, both for the block before, both for the block
# after, hint of the markup (1 article, -1 beside it, 0 none), text in its container, main text or not.
LABELLED_BLOCKS = """
120 0.00  90 0.00 140 0.05  1 1.00 1
 45 0.02  12 0.00  60 0.00  1 0.20 1
  1 0.00  80 0.00  70 0.00  1 0.05 1
  2 0.00   0 0.00  35 0.00  1 1.00 1
  8 0.00   0 0.00   1 0.00  1 0.40 1
  1 0.00   1 0.00   1 0.00  1 0.10 1
  3 0.00   6 1.00  50 0.00  1 1.00 1
 10 0.00   9 0.00   6 0.00  1 0.70 1
 20 0.30  40 0.00  30 0.00  1 0.30 1
  4 1.00  60 0.00  55 0.00  1 1.00 1
  6 0.50  30 0.10   5 0.00  1 0.60 1
  3 1.00   2 1.00   3 1.00  1 0.90 0
  5 1.00  40 0.00   4 1.00  1 1.00 0
  4 1.00   5 1.00   8 0.00  1 0.20 0
  2 1.00   3 1.00   0 0.00  1 0.05 0
 12 0.90   9 1.00  11 1.00  1 1.00 0
  2 1.00   0 0.00   2 1.00 -1 0.40 0
  3 1.00   2 1.00   9 0.00 -1 0.10 0
  9 0.00   2 1.00  12 0.00 -1 1.00 0
 30 0.00   3 1.00  15 0.00 -1 0.70 0
 80 0.00  60 0.00  70 0.00 -1 0.30 0
 12 0.10 100 0.00   0 0.00 -1 1.00 0
  1 0.00   1 0.00   1 0.00 -1 0.60 0
 50 0.00 120 0.00  40 0.00 -1 0.90 0
150 0.02   4 1.00  20 0.00 -1 1.00 0
  8 0.00   4 1.00  90 0.00 -1 0.20 0
 15 0.00   0 0.00 120 0.00 -1 0.05 0
 60 0.00  95 0.00 110 0.00 -1 1.00 0
  2 0.00  30 0.00  40 0.00 -1 0.40 0
160 0.00 150 0.00 130 0.00  0 1.00 1
300 0.01   9 0.00  10 0.00  0 1.00 1
 90 0.00  70 0.00  85 0.00  0 0.40 1
 60 0.05   8 0.00  75 0.00  0 1.00 1
 40 0.00   5 0.00  45 0.10  0 0.80 1
 25 0.10  60 0.00  30 0.00  0 1.00 1
 18 0.00  40 0.00  50 0.00  0 0.70 1
  6 0.00  55 0.00  65 0.00  0 1.00 1
  3 0.00  30 0.00  45 0.00  0 1.00 1
 11 0.00  28 0.00  25 0.00  0 0.90 1
 35 0.00   0 0.00   0 0.00  0 1.00 1
 70 0.00   3 1.00   4 1.00  0 1.00 1
  8 0.00   3 1.00  60 0.00  0 1.00 1
  7 0.00   9 0.00   8 0.00  0 1.00 1
  2 0.00  12 0.00  14 0.00  0 1.00 1
  4 0.00  80 0.00  12 0.00  0 1.00 1
  5 0.00   6 0.00   2 0.00  0 1.00 1
  2 1.00   3 1.00   2 1.00  0 0.00 0
  3 1.00   2 1.00   2 1.00  0 1.00 0
  4 0.80   5 1.00  70 0.00  0 1.00 0
  7 0.00   2 1.00   5 0.00  0 0.10 0
  5 0.00   6 0.00   4 0.00  0 0.30 0
  9 0.00  80 0.00   3 1.00  0 0.05 0
 12 0.10  90 0.00   0 0.00  0 0.10 0
 14 0.00  60 0.00   0 0.00  0 0.20 0
  8 0.00   1 1.00   6 0.00  0 0.35 0
 20 0.00  45 0.00   0 0.00  0 0.15 0
 25 0.80   6 1.00   5 0.90  0 0.40 0
 40 0.90  30 0.80  20 1.00  0 1.00 0
  3 0.00   0 0.00   4 1.00  0 0.05 0
  6 1.00  50 0.00  45 0.00  0 0.10 0
"""

# Elements whose text is never shown as running text.
SILENT = "script|style|noscript|template|title|textarea|iframe|object|svg|canvas|audio|video"
BESIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
ARTICLE = {"article", "main"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that hold running text or lay it out; any other block element is a container of texts.
LAYOUT = {
    "blockquote", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ol", "p",
    "pre", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Words in class, id or role that mark what stands beside an article.
BESIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|"
    r"reply|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.I)
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?:{SILENT})\b[^>]*/>
    |<(?P<silent>{SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-z!?][^>]*(?:>|\Z)
    |<[!?][^>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: int
    container: int


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space single."""
    blocks: list[Block] = []
    runs: list[str] = []
    linked = 0
    in_link = False
    # Element, the place that text in it has, and the number of the container that it is in or is.
    open_: list[tuple[str, int, int]] = []
    containers = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(runs).split())
        if text:
            blocks.append(Block(text, text.count(" ") + 1, linked, *(open_[-1][1:] if open_ else (0, 0))))
        runs.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        text = unescape(text) if "&" in text else text
        runs.append(text)
        if in_link:
            linked += len(text.split())

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            read(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            in_link = not found["end"]
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if tag in VOID or tag == "br":
            continue
        if found["end"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    if tag in INLINE and open_[-1][1] != (open_[i - 1][1] if i else 0):
                        flush()
                    del open_[i:]
                    break
            continue
        if tag not in INLINE and open_ and open_[-1][0] in ("p", tag if tag == "li" else "p"):
            open_.pop()
        place = _place(tag, found["attributes"], open_[-1][1] if open_ else 0)
        if tag in INLINE:
            # Formatting is often left open, so only inline elements set apart are followed.
            if place == (open_[-1][1] if open_ else 0):
                continue
            flush()
        inside = open_[-1][2] if open_ else 0
        if tag not in LAYOUT and tag not in INLINE:
            inside = containers = containers + 1
        open_.append((tag, place, inside))
    read(html[at:])
    flush()
    return blocks


def _place(tag: str, attributes: str, outer: int) -> int:
    if outer < 0 or tag in BESIDE or (tag == "header" and not outer):
        return -1
    if attributes:
        names = " ".join(" ".join(found) for found in NAMES.findall(attributes))
        if tag not in ("html", "body") and (BESIDE_NAMES.search(names) or HIDDEN.search(attributes)):
            return -1
    return 1 if tag in ARTICLE else outer


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block, with the columns of the labelled table."""
    own = np.zeros((len(blocks) + 2, 2))
    own[1:-1, 0] = [b.words for b in blocks]
    own[1:-1, 1] = [min(1.0, b.linked / b.words) for b in blocks]
    running = own[1:-1, 0] * (1 - own[1:-1, 1])
    _, container = np.unique([b.container for b in blocks], return_inverse=True)
    held = np.bincount(container, running)
    share = held[container] / max(held.max(), 1)
    return np.column_stack([own[1:-1], own[:-2], own[2:], [b.place for b in blocks], share])


@dataclass
class Node:
    """A leaf with its label, or a split: rows up to the limit go to `low`."""

    label: bool
    column: int = 0
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def train(rows: np.ndarray, labels: np.ndarray) -> Node:
    """A decision tree split by least Gini impurity until every leaf is pure."""
    node = Node(bool(labels.mean() >= 0.5))
    if labels.all() or not labels.any():
        return node
    best = np.inf
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if impurity < best - 1e-9:
                best, node.column, node.limit = impurity, column, limit
    if best < np.inf:
        low = rows[:, node.column] <= node.limit
        node.low, node.high = train(rows[low], labels[low]), train(rows[~low], labels[~low])
    return node


def classify(tree: Node, rows: np.ndarray) -> np.ndarray:
    if tree.low is None or tree.high is None:
        return np.full(len(rows), tree.label)
    low = rows[:, tree.column] <= tree.limit
    out = np.empty(len(rows), bool)
    out[low], out[~low] = classify(tree.low, rows[low]), classify(tree.high, rows[~low])
    return out


@lru_cache(1)
def default_tree() -> Node:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return train(table[:, :-1], table[:, -1] > 0)


def main_text(html: str, tree: Node | None = None) -> str:
    """The blocks of main text in page order, joined by one space."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    kept = classify(tree or default_tree(), features(blocks))
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame, html_column: str = "html", tree: Node | None = None) -> DataFrame:
    """Every row with the main text of its page: `document` (the other columns as a struct)
    and `text`.

    A null page or one without main text gives an empty text. Markup that is cut short or not
    closed is read as far as it goes. Repeated rows stay; an empty table gives an empty result.
    """
    tree = tree or default_tree()
    rows = pages.select(beside(pages, html_column), F.col(quoted(html_column)).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html or "", tree) for html in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(texts, pa.string())], ["document", "text"])

    schema = T.StructType([rows.schema["document"], T.StructField("text", T.StringType())])
    return rows.mapInArrow(extract, schema)
