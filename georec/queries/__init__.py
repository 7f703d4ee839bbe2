"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each ``*_sql`` module has brute-force DuckDB SQL reference queries for its sibling module.
"""
