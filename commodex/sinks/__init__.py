"""Sinks: CSV export, replaceable tables and versioned keyed snapshots."""
