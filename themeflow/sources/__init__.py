"""Readers and writers: landed vendor tables, stored artefacts and incremental ingest."""
