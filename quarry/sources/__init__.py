"""Readers and writers: declared-schema table scans, text and TSV files."""
