"""Reusable DataFrame operators: integrity checks, ids, chains and text rendering."""
