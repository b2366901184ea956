"""Run names from log paths and canonical names for log header columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_FILE_NAME = "results.csv"

# Raw log column names as a training run writes them, and our names for them.
CANONICAL_HEADERS = (
    ("epoch", "epoch"),
    ("metrics/mAP50(B)", "map50"),
    ("metrics/mAP50-95(B)", "map50_95"),
    ("metrics/precision(B)", "precision"),
    ("metrics/recall(B)", "recall"),
    ("val/box_loss", "val_box_loss"),
    ("val/cls_loss", "val_cls_loss"),
    ("val/dfl_loss", "val_dfl_loss"),
    ("train/box_loss", "train_box_loss"),
)

# Further log columns that the store keeps, which no summary or history needs.
MORE_HEADERS = (("train/cls_loss", "train_cls_loss"), ("lr/pg0", "lr_pg0"))

# Header names a log needs for the summary (epoch and the four metrics) and, in
# addition, for the training history (the four losses).
SUMMARY_HEADERS = tuple(raw for raw, _ in CANONICAL_HEADERS[:5])
HISTORY_HEADERS = tuple(raw for raw, _ in CANONICAL_HEADERS)

_EDGE_SPACE = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"


def trim_space(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends only."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def trimmed_header(header: Column | str) -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(h, trim_space)


def has_all(names: Column, required: tuple[str, ...]) -> Column:
    """True when the array ``names`` contains every required name."""
    return F.size(F.array_except(F.array(*[F.lit(r) for r in required]), names)) == 0


def missing_names(names: Column, required: tuple[str, ...]) -> Column:
    """The required names absent from ``names``, in the order given."""
    return F.filter(F.array(*[F.lit(r) for r in required]), lambda r: ~F.array_contains(names, r))


def run_name(path: Column | str, train_dir: Column | str) -> Column:
    """The run folder name of ``<train_dir>/<name>/results.csv``, taken verbatim.

    NULL unless the path is exactly that: a log one folder deeper (``.../old/results.csv``)
    or any other file is not a run log.
    """
    p = F.col(path) if isinstance(path, str) else path
    d = F.col(train_dir) if isinstance(train_dir, str) else train_dir
    suffix = "/" + LOG_FILE_NAME
    name = F.substr(p, F.length(d) + 2, F.length(p) - F.length(d) - 1 - len(suffix))
    ok = (
        (F.length(name) > 0)
        & ~name.contains("/")
        & (p == F.concat(d, F.lit("/"), name, F.lit(suffix)))
    )
    return F.when(ok, name)
