"""Declared schemas, table readers and the run-committed table store."""
