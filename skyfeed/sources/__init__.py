"""Schemas, readers and writers of the feed, topic, store and log tables."""

from skyfeed.sources.tables import (
    SCHEMAS, read_stream, read_table, table_path)

__all__ = ["SCHEMAS", "read_stream", "read_table", "table_path"]
