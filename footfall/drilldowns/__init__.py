"""Standalone queries for the intermediate steps of the three reports, for tracing a metric to its source rows.

Each query takes a session, a directory of Parquet tables and, where needed, a period.
"""
