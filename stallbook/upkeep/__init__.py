"""Incremental maintenance of stored tables: loads, restatements and merges."""
