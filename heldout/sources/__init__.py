"""Readers and writers: table scans with fixed schemas, saved stage files, TSV sinks."""
