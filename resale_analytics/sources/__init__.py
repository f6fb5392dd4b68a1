"""Readers and writers for landed data, CSV files, snapshots and archives."""
