"""Readers and writers: raw feeds, landed snapshots, workbooks and fetches."""
