"""Spark query plan helpers for truncating lineage, tuning parallelism and handling data skew."""
