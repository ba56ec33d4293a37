"""Scans and sinks: declared-schema readers and the writers the jobs publish with."""
