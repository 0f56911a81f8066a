"""Readers for the shop's landed data: Parquet tables, CSV feeds and exports, JSON payloads, JDBC."""
