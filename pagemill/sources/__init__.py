"""Readers and writers: stored tables, CSV lines, JSON payloads, JDBC and published snapshots."""
