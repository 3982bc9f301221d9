"""Typed scans of the stored tables and feeds, and snapshot sinks."""

from brasserie.sources.tables import SchemaMismatch, Tables, load_table, read_raw_text
from brasserie.sources.sinks import scratch_root, write_snapshot

__all__ = ["SchemaMismatch", "Tables", "load_table", "read_raw_text", "scratch_root", "write_snapshot"]
