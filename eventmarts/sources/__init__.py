"""Readers and writers: table scans, broker records, run layers and CSV."""
