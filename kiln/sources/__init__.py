"""Readers for CSV files, fetched documents, collections and message topics."""
