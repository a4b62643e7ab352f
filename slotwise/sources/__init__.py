"""Readers and writers for the platform's tables."""

from slotwise.sources.documents import LoadedTable, load_documents
from slotwise.sources.tables import Tables, read_table, read_stream
from slotwise.sources.sinks import (
    read_partitioned,
    write_partitioned,
    write_small_folders,
    write_text_documents,
    read_text_documents,
)

__all__ = [
    "LoadedTable",
    "load_documents",
    "Tables",
    "read_table",
    "read_stream",
    "read_partitioned",
    "write_partitioned",
    "write_small_folders",
    "write_text_documents",
    "read_text_documents",
]
