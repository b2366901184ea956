"""Column expressions: naming rules, measure transforms, paths and log headers."""

from trainscope.functions.measures import (
    ERRORS,
    LOSSES,
    MEASURES,
    METRICS,
    VIEWS,
    floored_error,
    log10_positive,
    nan_to_null,
)
from trainscope.functions.naming import (
    capitalize_version,
    experiment_label,
    name_descriptor,
    series_name,
    size_label,
    size_order,
    training_variant,
)
from trainscope.functions.paths import (
    CANONICAL_HEADERS,
    HISTORY_HEADERS,
    SUMMARY_HEADERS,
    has_all,
    missing_names,
    run_name,
    trim_space,
    trimmed_header,
)

__all__ = [
    "CANONICAL_HEADERS",
    "ERRORS",
    "HISTORY_HEADERS",
    "LOSSES",
    "MEASURES",
    "METRICS",
    "SUMMARY_HEADERS",
    "VIEWS",
    "capitalize_version",
    "experiment_label",
    "floored_error",
    "has_all",
    "log10_positive",
    "missing_names",
    "name_descriptor",
    "nan_to_null",
    "run_name",
    "series_name",
    "size_label",
    "size_order",
    "training_variant",
    "trim_space",
    "trimmed_header",
]
