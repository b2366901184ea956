"""Naming rules that turn a run's config into its series key, label and size rank.

All are built-in column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model sizes in ascending order; their position is the size rank (anything else is 99).
MODEL_SIZES = ("n", "s", "m", "l", "x")
UNRANKED_SIZE = 99

# Literal replacements that shorten a run name into a chart label, applied in this
# order; afterwards each non-overlapping pair of spaces becomes one space.
LABEL_REPLACEMENTS = (
    ("_", " "),
    ("pretrained", "pret."),
    ("backbone", "back."),
    ("rectFalse", ""),
    ("rectTrue", "rect"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_version(version: Column | str) -> Column:
    """First character upper case, the rest lower case; 'Unknown' when NULL."""
    v = F.coalesce(_col(version), F.lit("Unknown"))
    return F.concat(F.upper(F.substring(v, 1, 1)), F.lower(F.substr(v, F.lit(2))))


def training_variant(pretrained: Column | str, freeze_layers: Column | str) -> Column:
    """'Pretr.' or 'Scratch', then the freeze strategy when it is non-empty."""
    base = F.when(F.coalesce(_col(pretrained), F.lit(False)), F.lit("Pretr.")).otherwise(
        F.lit("Scratch")
    )
    freeze = _col(freeze_layers)
    return F.when(freeze.isNotNull() & (freeze != ""), F.concat_ws(" ", base, freeze)).otherwise(
        base
    )


def name_descriptor(experiment: Column | str) -> Column:
    """Second '_' piece of the text between the first 'rect' and the next one (or the end),
    with 'size' shortened to 'sz'; NULL when the name has no 'rect' or the piece is
    absent or empty."""
    after_rect = F.get(F.split(_col(experiment), "rect", -1), 1)
    piece = F.get(F.split(after_rect, "_", -1), 1)
    return F.when(piece != "", F.replace(piece, F.lit("size"), F.lit("sz")))


def series_name(
    model_version: Column | str,
    pretrained: Column | str,
    freeze_layers: Column | str,
    rect_mode: Column | str,
    experiment: Column | str,
) -> Column:
    """Version, training variant, 'rect' when the config flag says so, descriptor."""
    return F.concat_ws(
        " ",
        capitalize_version(model_version),
        training_variant(pretrained, freeze_layers),
        F.when(F.coalesce(_col(rect_mode), F.lit(False)), F.lit("rect")),
        name_descriptor(experiment),
    )


def experiment_label(experiment: Column | str) -> Column:
    """Short display label; not trimmed and not necessarily unique."""
    out = _col(experiment)
    for search, replacement in LABEL_REPLACEMENTS:
        out = F.replace(out, F.lit(search), F.lit(replacement))
    return F.replace(out, F.lit("  "), F.lit(" "))


def size_label(model_size: Column | str) -> Column:
    """The model size, 'Unknown' when absent."""
    return F.coalesce(_col(model_size), F.lit("Unknown"))


def size_order(model_size: Column | str) -> Column:
    """0 to 4 for exactly n, s, m, l, x; 99 for anything else (case-sensitive)."""
    ranks = F.create_map(
        *[x for i, s in enumerate(MODEL_SIZES) for x in (F.lit(s), F.lit(i))]
    )
    return F.coalesce(F.try_element_at(ranks, _col(model_size)), F.lit(UNRANKED_SIZE)).cast(
        "int"
    )
