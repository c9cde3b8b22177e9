"""Readers and writers: declared-schema table scans, drifted-file ingest, result files."""
