"""Readers of the tracking store and of raw experiment folders, and table writers."""

from trainscope.sources.store import (
    SCHEMAS,
    TABLE_NAMES,
    TrackingStore,
    empty_store,
    read_store,
    read_table,
)

__all__ = ["SCHEMAS", "TABLE_NAMES", "TrackingStore", "empty_store", "read_store", "read_table"]
