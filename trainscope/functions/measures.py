"""Measure columns of a training log and the values derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical measure columns of an epoch log, in the order the curves show them.
METRICS = ("map50", "map50_95", "precision", "recall")
LOSSES = ("val_box_loss", "val_cls_loss", "val_dfl_loss", "train_box_loss")
ERRORS = tuple(f"error_{m}" for m in METRICS)
MEASURES = METRICS + LOSSES

# Errors are floored here so that a perfect score still has a place on a log axis.
ERROR_FLOOR = 1e-6

# The three curve views and the columns each one shows.
VIEWS = (
    ("linear", METRICS),
    ("log_loss", LOSSES),
    ("log_error", ERRORS),
)
LOG_VIEWS = ("log_loss", "log_error")


def nan_to_null(c: Column | str) -> Column:
    """NaN (the text 'nan' in a log) counts as a missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def floored_error(metric: Column | str) -> Column:
    """1 - metric, at least ERROR_FLOOR, no upper bound; NULL stays NULL."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return F.when(m.isNotNull(), F.greatest(F.lit(1.0) - m, F.lit(ERROR_FLOOR)))


def log10_positive(value: Column | str) -> Column:
    """Base-10 logarithm of a positive value; NULL for NULL, zero or negative."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v > 0, F.log10(v))
