"""Data quality checks for values that the mart drops, replaces with a default or double-counts."""
