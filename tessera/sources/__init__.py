"""Readers: warehouse tables, delimited text and columnar tables."""
