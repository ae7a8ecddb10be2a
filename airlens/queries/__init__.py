"""Predefined queries with the signature ``query(spark, data_dir)`` over a snapshot directory.

Snapshots are read-only: a query that runs a job does so in a sandbox warehouse.
Each ``*_sql`` module reimplements its sibling module in DuckDB SQL, as an independent check.
"""
