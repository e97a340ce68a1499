"""Readers and writers: typed table ingest, CSV stage export,
and incremental (exactly-once) landing of arriving batches."""
