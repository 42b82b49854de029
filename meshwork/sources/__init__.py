"""Scans, text-line parsers, text sinks, round snapshots and catalog tables."""
