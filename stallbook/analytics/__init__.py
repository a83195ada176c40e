"""Analyses built on the fact tables, beyond the management reports."""
