"""Readers: code-set files, report-extract archives and relational databases.

The Parquet input tables themselves are read through :class:`cohortscan.model.Tables`.
"""
