"""Readers: raw tables with declared schemas, and CSV files of the screener."""
