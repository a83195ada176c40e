"""Persistence of output and intermediate tables on shared storage."""
