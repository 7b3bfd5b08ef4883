"""Readers and writers for the raw feeds, the stored tables and the reports."""
