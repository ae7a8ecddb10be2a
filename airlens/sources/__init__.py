"""Readers for landed input files, and the Parquet tables maintained by the jobs."""
