"""Predefined queries over a dataset directory.

Each public function takes a SparkSession and a directory of ``<table>.parquet`` inputs, and returns a
DataFrame. Queries that write tables use a temporary warehouse and leave the input directory unchanged.

Each ``*_SQL`` constant is a reference implementation in plain DuckDB SQL, not optimized for scale. The
tests compare each query's result against it.
"""
