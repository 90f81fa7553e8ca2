"""Readers and writers: declared-schema scans, the stored campaign query, sinks."""

from cohortcast.sources.tables import SchemaMismatch, Sources, load_sources, read_source

__all__ = ["SchemaMismatch", "Sources", "load_sources", "read_source"]
