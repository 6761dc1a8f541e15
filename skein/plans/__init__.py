"""Whole jobs taking (spark, root), where root holds the input tables as <name>.parquet."""
