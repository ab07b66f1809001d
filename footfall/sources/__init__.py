"""Readers and writers: the log topic, the offset ledger, visitor sets, sinks."""
